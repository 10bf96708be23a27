WITH by_name (search_name, list_name, code, entry_name) AS (
    SELECT list_name, list_name, code, entry_name FROM code_lists
    WHERE CASE list_name
        WHEN 'country' THEN entry_name ILIKE '%isles%' AND is_territory
        WHEN 'relationship' THEN entry_name ILIKE '%by%'
        WHEN 'occupation' THEN entry_name ILIKE '%service%'
        WHEN 'role_type' THEN entry_name ILIKE '%post%'
        WHEN 'sanctions_reference' THEN entry_name ILIKE '%freeze%' END
    UNION ALL
    SELECT 'suspended', list_name, code, entry_name FROM code_lists
    WHERE list_name = 'sanctions_reference' AND list_status = 'Suspended'
    UNION ALL
    SELECT 'source', 'source', info_source_id::VARCHAR, source_name FROM information_sources
    WHERE source_name ILIKE '%court%'
),
by_code (search_name, list_name, code, entry_name) AS (
    SELECT 'description', list_name, code, entry_name FROM code_lists
    WHERE list_name IN ('description1', 'description2', 'description3') AND entry_name ILIKE '%class%'
    UNION ALL
    SELECT list_name, list_name, code, entry_name FROM code_lists
    WHERE list_name IN ('name_type', 'date_type') AND record_type = 'Person'
)
SELECT search_name, row_no::INT AS row_no, list_name, code, entry_name FROM (
    SELECT *, row_number() OVER (PARTITION BY search_name ORDER BY entry_name, code) AS row_no FROM by_name
    UNION ALL
    SELECT *, row_number() OVER (PARTITION BY search_name ORDER BY list_name, length(code), code) FROM by_code
)
WHERE row_no <= 100
