SELECT search_name, a.* EXCLUDE (last_updated)
FROM associations a, (VALUES ('all'), ('public_figure'), ('special_entity')) s (search_name)
WHERE CASE search_name
    WHEN 'all' THEN target_type = 'ENTITY' AND target_id = (SELECT min(entity_id) FROM entities) AND NOT is_former
    WHEN 'public_figure' THEN source_type = 'PERSON' AND source_id = (SELECT min(person_id) FROM persons)
    ELSE source_type = 'ENTITY' AND target_type = 'PERSON' AND relationship_code = 20 END
QUALIFY row_number() OVER (PARTITION BY search_name ORDER BY association_id) <= 100
