WITH RECURSIVE entries AS (FROM code_lists WHERE list_name IN ('description1', 'description2', 'description3')),
named AS (
    SELECT subject_type, subject_id, list_name, code, parent_code, true AS is_direct
    FROM subject_facts JOIN {subjects} s USING (subject_type, subject_id),
         LATERAL (VALUES ('description1', description_fact.description1_id),
                         ('description2', description_fact.description2_id),
                         ('description3', description_fact.description3_id)) v (level, id)
         JOIN entries ON list_name = level AND code = id::VARCHAR
    WHERE fact_kind = 'description'
    UNION
    SELECT subject_type, subject_id, p.list_name, p.code, p.parent_code, false
    FROM named n JOIN entries p ON p.list_name[-1]::INT = n.list_name[-1]::INT - 1 AND p.code = n.parent_code::VARCHAR
)
SELECT list_name, code, entry_name,
       count(DISTINCT subject_type || subject_id) FILTER (is_direct) AS direct_subjects,
       count(DISTINCT subject_type || subject_id) AS total_subjects
FROM entries LEFT JOIN named USING (list_name, code) GROUP BY ALL
