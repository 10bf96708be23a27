WITH chains AS (SELECT entity_id, owner_id FROM {ownership_chains} WHERE owner_type = 'ENTITY')
SELECT forth.entity_id, min(forth.owner_id) AS ring_id, count(*) AS ring_size
FROM chains forth
JOIN chains back ON back.entity_id = forth.owner_id AND back.owner_id = forth.entity_id
GROUP BY forth.entity_id
