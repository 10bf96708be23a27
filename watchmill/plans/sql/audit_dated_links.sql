WITH links AS (
    SELECT *, min(link_id) OVER (PARTITION BY table_name, owner_id, associate_id, associate_type, relationship_code)
              AS first_id
    FROM {dated_links}
)
SELECT table_name, link_id, rule_name, CASE rule_name WHEN 'repeated_key' THEN first_id END AS first_id
FROM links, (VALUES ('bad_type'), ('unknown_owner'), ('unknown_associate'), ('unknown_code'), ('too_long'),
                    ('repeated_key')) r (rule_name)
WHERE CASE rule_name
    WHEN 'bad_type' THEN associate_type NOT IN ('PERSON', 'ENTITY')
    WHEN 'unknown_owner' THEN owner_id IS NOT NULL
        AND NOT EXISTS (FROM {subjects} WHERE subject_type = owner_type AND subject_id = owner_id)
    WHEN 'unknown_associate' THEN associate_type IN ('PERSON', 'ENTITY')
        AND NOT EXISTS (FROM {subjects} WHERE subject_type = associate_type AND subject_id = associate_id)
    WHEN 'unknown_code' THEN relationship_code IS NOT NULL
        AND NOT EXISTS (FROM code_lists WHERE list_name = 'relationship' AND code = relationship_code::TEXT)
    WHEN 'too_long' THEN length(start_month) > 20 OR length(end_month) > 20
    ELSE link_id > first_id AND owner_id IS NOT NULL AND relationship_code IS NOT NULL END
