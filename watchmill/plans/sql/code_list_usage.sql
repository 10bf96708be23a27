WITH cited (list_name, code) AS (
    SELECT 'name_type', if(subject_type = 'PERSON', 'Person:', 'Entity:') || name_type_id FROM subject_names
    UNION ALL SELECT 'relationship', relationship_code::TEXT FROM associations
    UNION ALL SELECT 'date_type', if(subject_type = 'PERSON', 'Person:', 'Entity:') || date_fact.date_type_id
        FROM subject_facts WHERE fact_kind = 'date'
    UNION ALL SELECT 'description1', description_fact.description1_id::TEXT
        FROM subject_facts WHERE fact_kind = 'description'
    UNION ALL SELECT 'description2', description_fact.description2_id::TEXT
        FROM subject_facts WHERE fact_kind = 'description'
    UNION ALL SELECT 'description3', description_fact.description3_id::TEXT
        FROM subject_facts WHERE fact_kind = 'description'
    UNION ALL SELECT 'sanctions_reference', sanction_fact.reference_code::TEXT
        FROM subject_facts WHERE fact_kind = 'sanction'
    UNION ALL SELECT 'role_type', role_fact.role_type_id::TEXT FROM subject_facts WHERE fact_kind = 'role'
    UNION ALL SELECT 'occupation', role_fact.occupation_code::TEXT FROM subject_facts WHERE fact_kind = 'role'
    UNION ALL SELECT 'country', address_fact.country_code FROM subject_facts WHERE fact_kind = 'address'
    UNION ALL SELECT 'country', birth_place_fact.country_code FROM subject_facts WHERE fact_kind = 'birth_place'
)
SELECT list_name, code, entry_name, count(cited.code) AS use_count
FROM code_lists LEFT JOIN cited USING (list_name, code)
GROUP BY ALL
