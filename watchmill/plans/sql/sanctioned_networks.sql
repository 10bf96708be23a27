WITH RECURSIVE network AS (
    SELECT subject_id AS person_id, 1 AS depth, association_id
    FROM {own_links} o JOIN {listed} l USING (subject_type, subject_id) WHERE subject_type = 'PERSON'
    UNION
    SELECT person_id, depth + 1, o.association_id FROM network n JOIN {onward_links} o ON o.from_id = n.association_id
    WHERE depth < 2
)
SELECT person_id,
       row_number() OVER (PARTITION BY person_id ORDER BY depth, relationship_name, association_id)::INT AS row_no,
       depth, association_id, relationship_name
FROM network JOIN {named_links} a USING (association_id) QUALIFY row_no <= 1000
