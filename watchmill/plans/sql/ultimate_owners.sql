SELECT entity_id, owner_type, owner_id, hops, listed.subject_id IS NOT NULL AS owner_listed
FROM {ownership_chains} chains
LEFT JOIN {listed} listed ON listed.subject_type = owner_type AND listed.subject_id = owner_id
WHERE owner_type = 'PERSON' OR owner_id NOT IN (SELECT source_id FROM {ownership_links})
