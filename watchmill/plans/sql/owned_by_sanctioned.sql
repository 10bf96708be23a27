SELECT entity_id, owner_type, owner_id, hops
FROM {ownership_chains} chains
JOIN {listed} listed ON listed.subject_type = owner_type AND listed.subject_id = owner_id
WHERE entity_id NOT IN (SELECT subject_id FROM {listed} WHERE subject_type = 'ENTITY')
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY hops, owner_id, owner_type) = 1
