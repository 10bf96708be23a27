WITH withdrawn AS (
    SELECT 'persons' AS table_name, 'PERSON' AS subject_type, person_id AS subject_id
    FROM persons WHERE record_action = 'del'
    UNION ALL
    SELECT 'entities', 'ENTITY', entity_id FROM entities WHERE record_action = 'del'
),
links AS (
    SELECT association_id FROM associations JOIN withdrawn ON source_type = subject_type AND source_id = subject_id
    UNION
    SELECT association_id FROM associations JOIN withdrawn ON target_type = subject_type AND target_id = subject_id
)
SELECT table_name, subject_id AS row_id FROM withdrawn
UNION ALL SELECT 'subject_names', name_id FROM subject_names JOIN withdrawn USING (subject_type, subject_id)
UNION ALL SELECT 'subject_facts', fact_id FROM subject_facts JOIN withdrawn USING (subject_type, subject_id)
UNION ALL SELECT 'associations', association_id FROM links
UNION ALL SELECT 'association_details', detail_id FROM association_details JOIN links USING (association_id)
