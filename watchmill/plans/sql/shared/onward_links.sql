SELECT a.association_id AS from_id, b.association_id
FROM associations a JOIN associations b ON b.source_type = a.target_type AND b.source_id = a.target_id
UNION
SELECT a.association_id, b.association_id
FROM associations a JOIN associations b ON b.target_type = a.source_type AND b.target_id = a.source_id
