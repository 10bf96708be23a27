SELECT fact_id, subject_type, subject_id,
       row_number() OVER (PARTITION BY subject_type, subject_id ORDER BY source_name, fact_id)::INT AS row_no,
       info_source_id, source_name, source_description, source_url
FROM subject_facts JOIN information_sources USING (info_source_id)
WHERE fact_kind = 'source' AND subject_id IS NOT NULL
