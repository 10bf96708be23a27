WITH RECURSIVE links AS {ownership_links},
chains (entity_id, owner_type, owner_id, hops) USING KEY (entity_id, owner_type, owner_id) AS (
    SELECT source_id, target_type, target_id, 1 FROM links
    UNION ALL
    SELECT DISTINCT c.entity_id, l.target_type, l.target_id, c.hops + 1
    FROM chains c
    JOIN links l ON c.owner_type = 'ENTITY' AND c.owner_id = l.source_id
    ANTI JOIN recurring.chains known
        ON known.entity_id = c.entity_id AND known.owner_type = l.target_type AND known.owner_id = l.target_id
)
SELECT * FROM chains
