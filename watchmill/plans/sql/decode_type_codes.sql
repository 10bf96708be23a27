WITH typed (list_name, row_id, type_id, stored_label, prefix) AS (
    SELECT 'name_type', name_id, name_type_id, name_type, if(subject_type = 'PERSON', 'Person:', 'Entity:')
    FROM subject_names
    UNION ALL
    SELECT 'date_type', fact_id, date_fact.date_type_id, date_fact.date_type,
           if(subject_type = 'PERSON', 'Person:', 'Entity:')
    FROM subject_facts WHERE fact_kind = 'date'
    UNION ALL
    SELECT 'role_type', fact_id, role_fact.role_type_id, role_fact.role_type, ''
    FROM subject_facts WHERE fact_kind = 'role'
)
SELECT t.list_name, row_id, type_id, stored_label, entry_name AS list_label, stored_label = entry_name AS agrees
FROM typed t LEFT JOIN code_lists c ON c.list_name = t.list_name AND c.code = prefix || type_id
