SELECT source_type AS subject_type, source_id AS subject_id, association_id FROM associations
UNION
SELECT target_type, target_id, association_id FROM associations
