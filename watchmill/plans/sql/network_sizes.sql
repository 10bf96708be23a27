WITH near AS (
    SELECT subject_type, subject_id,
           count(*) FILTER (source_type = subject_type AND source_id = subject_id) AS outs,
           count(*) FILTER (target_type = subject_type AND target_id = subject_id) AS ins,
           count(*) AS near_links
    FROM {own_links} o JOIN associations USING (association_id) GROUP BY ALL
),
far AS (
    SELECT subject_type, subject_id, count(DISTINCT n.association_id) AS far_links
    FROM {own_links} o JOIN {onward_links} n ON n.from_id = o.association_id GROUP BY ALL
)
SELECT subject_type, subject_id, coalesce(outs, 0) AS out_links, coalesce(ins, 0) AS in_links,
       coalesce(near_links, 0) AS depth1_links, coalesce(far_links, 0) AS depth2_links
FROM {subjects} s LEFT JOIN near USING (subject_type, subject_id) LEFT JOIN far USING (subject_type, subject_id)
