WITH shown AS (
    FROM {full_names} WHERE is_primary QUALIFY name_id = min(name_id) OVER (PARTITION BY subject_type, subject_id)
)
SELECT subject_type, subject_id, full_name AS display_name,
       list_sort(list_distinct(list(reference_code))) AS reference_codes,
       count(DISTINCT code) FILTER (list_status = 'Current') AS current_lists,
       min(start_date) AS listed_since
FROM {covering_sanctions} s
LEFT JOIN shown USING (subject_type, subject_id)
LEFT JOIN code_lists ON list_name = 'sanctions_reference' AND code = reference_code::VARCHAR
GROUP BY subject_type, subject_id, full_name
