SELECT DISTINCT source_id, target_type, target_id
FROM associations a
JOIN entities e ON a.source_type = 'ENTITY' AND a.source_id = e.entity_id
JOIN {subjects} s ON s.subject_type = a.target_type AND s.subject_id = a.target_id
WHERE relationship_code = 20 AND is_former IS NOT TRUE AND NOT (target_type = 'ENTITY' AND target_id = source_id)
