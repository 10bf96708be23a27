WITH RECURSIVE entries AS (
    SELECT list_name[-1]::INT AS tree_level, TRY_CAST(code AS INT) AS description_id,
           entry_name, parent_code, record_type
    FROM code_lists
    WHERE list_name IN ('description1', 'description2', 'description3') AND TRY_CAST(code AS INT)::VARCHAR = code
),
tree AS (
    SELECT root_filter, e.*, [description_id] AS id_path
    FROM entries e, (VALUES ('all'), ('Person')) f (root_filter)
    WHERE root_filter = 'all' OR record_type = 'Person'
    UNION ALL
    SELECT root_filter, e.*, list_append(id_path, e.description_id)
    FROM tree t JOIN entries e ON e.tree_level = t.tree_level + 1 AND e.parent_code = t.description_id
)
SELECT root_filter, row_number() OVER (PARTITION BY root_filter ORDER BY id_path, tree_level)::INT AS row_no,
       * EXCLUDE (root_filter)
FROM tree QUALIFY row_no <= 1000
