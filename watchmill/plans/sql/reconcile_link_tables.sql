WITH plain AS (
    SELECT source_type, source_id, target_type, target_id, relationship_code,
           count(*) AS total, count(*) FILTER (is_former) AS former
    FROM associations GROUP BY ALL
),
dated AS (
    SELECT owner_type, owner_id, associate_type, associate_id, relationship_code AS code,
           count(*) AS total, count(*) FILTER (is_former) AS former
    FROM {dated_links} GROUP BY ALL
)
SELECT coalesce(source_type, owner_type) AS source_type, coalesce(source_id, owner_id) AS source_id,
       coalesce(target_type, associate_type) AS target_type, coalesce(target_id, associate_id) AS target_id,
       coalesce(relationship_code, code) AS relationship_code,
       CASE WHEN d.total IS NULL THEN 'only_association' WHEN p.total IS NULL THEN 'only_dated'
            WHEN p.total != d.total THEN 'count_differs' WHEN p.former != d.former THEN 'former_differs' END AS finding,
       coalesce(p.total, 0) AS association_count, coalesce(d.total, 0) AS dated_count,
       coalesce(p.former, 0) AS association_former, coalesce(d.former, 0) AS dated_former
FROM plain p FULL JOIN dated d
  ON source_type = owner_type AND source_id = owner_id AND target_type = associate_type AND target_id = associate_id
 AND relationship_code IS NOT DISTINCT FROM code
WHERE finding IS NOT NULL
