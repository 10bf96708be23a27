WITH RECURSIVE network AS (
    SELECT 1 AS depth, association_id FROM {own_links}
    WHERE subject_type = 'PERSON' AND subject_id = (SELECT min(person_id) FROM persons)
    UNION
    SELECT depth + 1, o.association_id FROM network n JOIN {onward_links} o ON o.from_id = n.association_id
    WHERE depth < 2
)
SELECT depth, association_id, source_id, source_type, target_id, target_type, relationship_code, relationship_name,
       is_former
FROM network JOIN {named_links} a USING (association_id)
ORDER BY depth, relationship_name NULLS LAST, association_id LIMIT 1000
