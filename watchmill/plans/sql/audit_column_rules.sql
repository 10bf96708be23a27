WITH texts (table_name, row_id, column_name, content) AS (
    UNPIVOT (SELECT 'persons', person_id, gender, record_action, active_status FROM persons)
        ON gender, record_action, active_status
    UNION ALL
    UNPIVOT (SELECT 'entities', entity_id, record_action, active_status, entity_type FROM entities)
        ON record_action, active_status, entity_type
    UNION ALL
    UNPIVOT (SELECT 'subject_names', name_id, name_type, title_honorific, suffix, maiden_name, first_name,
                    middle_name, surname, entity_name FROM subject_names)
        ON name_type, title_honorific, suffix, maiden_name, first_name, middle_name, surname, entity_name
    UNION ALL
    SELECT 'information_sources', info_source_id, 'source_name', source_name FROM information_sources
    UNION ALL
    UNPIVOT (SELECT 'association_details', detail_id, start_month, end_month, verification_status
             FROM association_details)
        ON start_month, end_month, verification_status
)
SELECT table_name, row_id, column_name, 'too_long' AS rule_name FROM texts
WHERE length(content) > CASE
    WHEN column_name = 'gender' THEN 10
    WHEN column_name IN ('start_month', 'end_month', 'verification_status') THEN 20
    WHEN column_name IN ('record_action', 'active_status', 'entity_type', 'name_type') THEN 50
    WHEN column_name IN ('title_honorific', 'suffix') THEN 100
    ELSE 255 END
UNION ALL
SELECT 'associations', association_id, 'source_type', 'bad_type' FROM associations
WHERE source_type NOT IN ('PERSON', 'ENTITY')
UNION ALL
SELECT 'associations', association_id, 'target_type', 'bad_type' FROM associations
WHERE target_type NOT IN ('PERSON', 'ENTITY')
UNION ALL
SELECT 'association_details', detail_id, 'confidence_level', 'out_of_range' FROM association_details
WHERE confidence_level NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'subject_facts', fact_id, if(fact_kind = 'image', 'url', 'reference_code'), 'required' FROM subject_facts
WHERE fact_kind = 'image' AND image_fact.url IS NULL OR fact_kind = 'sanction' AND sanction_fact.reference_code IS NULL
