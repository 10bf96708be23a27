WITH RECURSIVE network AS (
    SELECT 1 AS depth, association_id FROM {own_links}
    WHERE subject_type = 'ENTITY' AND subject_id = (SELECT min(entity_id) FROM entities)
    UNION
    SELECT depth + 1, o.association_id FROM network n JOIN {onward_links} o ON o.from_id = n.association_id
    WHERE depth < 3
),
latest AS (FROM association_details QUALIFY detail_id = max(detail_id) OVER (PARTITION BY association_id))
SELECT depth, association_id, source_id, source_type, target_id, target_type, relationship_code, relationship_name,
       is_former, detail_id, notes, confidence_level, verification_status
FROM network JOIN {named_links} a USING (association_id) LEFT JOIN latest USING (association_id)
