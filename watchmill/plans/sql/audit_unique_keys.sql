WITH groups (table_name, first_id, last_id, row_count) AS (
    SELECT 'subject_names', min(name_id), max(name_id), count(*) FROM subject_names
    WHERE subject_id IS NOT NULL AND name_type IS NOT NULL AND is_primary IS NOT NULL
    GROUP BY subject_type, subject_id, name_type, is_primary
    UNION ALL
    SELECT 'associations', min(association_id), max(association_id), count(*) FROM associations
    WHERE relationship_code IS NOT NULL
    GROUP BY source_id, source_type, target_id, target_type, relationship_code
    UNION ALL
    SELECT 'information_sources', min(info_source_id), max(info_source_id), count(*) FROM information_sources
    GROUP BY source_name
    UNION ALL
    SELECT 'subject_facts', min(fact_id), max(fact_id), count(*) FROM subject_facts
    WHERE fact_kind = 'source' AND subject_id IS NOT NULL AND info_source_id IS NOT NULL
    GROUP BY subject_type, subject_id, info_source_id
)
SELECT * FROM groups WHERE row_count > 1
