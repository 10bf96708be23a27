WITH ties (subject_type, subject_id, other_type, other_id, is_former, relationship_name) AS (
    SELECT source_type, source_id, target_type, target_id, is_former, relationship_name FROM {stored_links}
    UNION ALL
    SELECT target_type, target_id, source_type, source_id, is_former, relationship_name FROM {stored_links}
)
SELECT t.subject_type, t.subject_id,
       count(DISTINCT other_type || other_id) FILTER (is_former IS NOT TRUE) AS current_count,
       count(DISTINCT other_type || other_id) - current_count AS former_count,
       list_sort(list_distinct(list(relationship_name))) AS relationship_names
FROM ties t
ANTI JOIN {listed} own USING (subject_type, subject_id)
JOIN {listed} l ON l.subject_type = other_type AND l.subject_id = other_id
GROUP BY t.subject_type, t.subject_id
