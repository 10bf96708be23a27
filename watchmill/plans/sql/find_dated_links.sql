SELECT search_name, l.* EXCLUDE (table_name, owner_type, created_at)
FROM {dated_links} l
JOIN (VALUES ('of_person', 'PERSON', 0), ('to_entity', 'PERSON', 20), ('of_entity', 'ENTITY', 0),
             ('to_person', 'ENTITY', 0)) s (search_name, owner_type, skipped) USING (owner_type)
WHERE CASE search_name
    WHEN 'of_person' THEN owner_id = (SELECT min(person_id) FROM persons)
    WHEN 'of_entity' THEN owner_id = (SELECT min(entity_id) FROM entities)
    WHEN 'to_person' THEN associate_type = 'PERSON' AND relationship_code = 20
    ELSE associate_type = 'ENTITY' AND associate_id = (SELECT min(entity_id) FROM entities) AND NOT is_former END
QUALIFY row_number() OVER (PARTITION BY search_name ORDER BY link_id) - skipped BETWEEN 1 AND 100
