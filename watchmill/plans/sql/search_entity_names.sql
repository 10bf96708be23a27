SELECT search_term, row_number() OVER (PARTITION BY search_term ORDER BY entity_id, name_id)::INT AS row_no,
       entity_id, name_id, active_status, entity_type, entity_name
FROM entities JOIN subject_names ON subject_type = 'ENTITY' AND subject_id = entity_id,
     (VALUES ('TRADING'), ('É'), ('tis%m_n')) t (search_term)
WHERE lower(entity_name) LIKE '%' || lower(search_term) || '%'
QUALIFY row_no <= 100
