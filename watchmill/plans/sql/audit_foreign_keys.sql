WITH facts AS (SELECT *, if(subject_type = 'PERSON', 'Person:', 'Entity:') AS prefix FROM subject_facts),
coded (table_name, row_key, column_name, bad_value, list_name, prefix) AS (
    SELECT 'subject_names', name_id::VARCHAR, 'name_type_id', name_type_id::VARCHAR, 'name_type',
           if(subject_type = 'PERSON', 'Person:', 'Entity:')
    FROM subject_names
    UNION ALL
    SELECT 'subject_facts', fact_id::VARCHAR, field, code, list, if(list = 'date_type', prefix, '')
    FROM facts, LATERAL (VALUES
        ('description', 'description1_id', description_fact.description1_id::VARCHAR, 'description1'),
        ('description', 'description2_id', description_fact.description2_id::VARCHAR, 'description2'),
        ('description', 'description3_id', description_fact.description3_id::VARCHAR, 'description3'),
        ('role', 'role_type_id', role_fact.role_type_id::VARCHAR, 'role_type'),
        ('role', 'occupation_code', role_fact.occupation_code::VARCHAR, 'occupation'),
        ('date', 'date_type_id', date_fact.date_type_id::VARCHAR, 'date_type'),
        ('address', 'country_code', address_fact.country_code, 'country'),
        ('birth_place', 'country_code', birth_place_fact.country_code, 'country'),
        ('sanction', 'reference_code', sanction_fact.reference_code::VARCHAR, 'sanctions_reference')
    ) v (kind, field, code, list)
    WHERE kind = fact_kind
    UNION ALL
    SELECT 'associations', association_id::VARCHAR, 'relationship_code', relationship_code::VARCHAR, 'relationship', ''
    FROM associations
    UNION ALL
    SELECT 'code_lists', list_name || ':' || code, 'parent_code', parent_code::VARCHAR,
           if(list_name = 'description2', 'description1', 'description2'), ''
    FROM code_lists WHERE list_name IN ('description2', 'description3', 'sanctions_reference')
),
ends (table_name, row_id, column_name, subject_type, subject_id) AS (
    SELECT 'subject_names', name_id, 'subject_id', subject_type, subject_id FROM subject_names
    UNION ALL SELECT 'subject_facts', fact_id, 'subject_id', subject_type, subject_id FROM subject_facts
    UNION ALL SELECT 'associations', association_id, 'source_id', source_type, source_id FROM associations
    UNION ALL SELECT 'associations', association_id, 'target_id', target_type, target_id FROM associations
)
SELECT table_name, row_key, column_name, bad_value FROM coded p
WHERE bad_value IS NOT NULL
  AND NOT EXISTS (FROM code_lists c WHERE c.list_name = p.list_name AND c.code = p.prefix || p.bad_value)
UNION ALL
SELECT table_name, row_id::VARCHAR, column_name, subject_id::VARCHAR
FROM ends ANTI JOIN {subjects} s USING (subject_type, subject_id) WHERE subject_id IS NOT NULL
UNION ALL
SELECT 'subject_facts', fact_id::VARCHAR, 'info_source_id', info_source_id::VARCHAR
FROM subject_facts ANTI JOIN information_sources USING (info_source_id)
WHERE fact_kind = 'source' AND info_source_id IS NOT NULL
UNION ALL
SELECT 'association_details', detail_id::VARCHAR, 'association_id', association_id::VARCHAR
FROM association_details ANTI JOIN associations USING (association_id) WHERE association_id IS NOT NULL
