WITH facts AS (
    SELECT *, CASE fact_kind
        WHEN 'role' THEN 'occupation ' || role_fact.occupation_code
        WHEN 'sanction' THEN 'sanctions_reference ' || sanction_fact.reference_code
        WHEN 'address' THEN 'country ' || address_fact.country_code
        WHEN 'birth_place' THEN 'country ' || birth_place_fact.country_code
        WHEN 'description' THEN coalesce('description3 ' || description_fact.description3_id,
                                         'description2 ' || description_fact.description2_id,
                                         'description1 ' || description_fact.description1_id) END AS entry
    FROM subject_facts
    WHERE fact_kind IN ('description', 'date', 'sanction', 'address', 'image')
       OR subject_type = 'PERSON' AND fact_kind IN ('role', 'birth_place', 'document')
       OR subject_type = 'ENTITY' AND fact_kind = 'vessel'
),
items (subject_type, subject_id, section, row_id, label, is_first, source_name) AS (
    SELECT *, 'root', subject_id, NULL::TEXT, false, '' FROM {subjects}
    UNION ALL
    SELECT subject_type, subject_id, 'name', name_id, NULL, is_primary IS TRUE, '' FROM subject_names
    UNION ALL
    SELECT subject_type, subject_id, fact_kind, fact_id, entry_name,
           fact_kind = 'image' AND image_fact.is_primary IS TRUE, ''
    FROM facts LEFT JOIN code_lists ON entry = list_name || ' ' || code
    UNION ALL
    SELECT subject_type, subject_id, fact_kind, fact_id, source_name, false, source_name
    FROM subject_facts JOIN information_sources USING (info_source_id) WHERE fact_kind = 'source'
)
SELECT subject_type, subject_id, section,
       row_number() OVER (PARTITION BY subject_type, subject_id, section
                          ORDER BY is_first DESC, source_name, row_id)::INT AS row_no,
       row_id, label
FROM items i SEMI JOIN {subjects} s USING (subject_type, subject_id)
WHERE EXISTS (FROM search_requests r WHERE r.subject_type = i.subject_type AND candidate_id = i.subject_id)
