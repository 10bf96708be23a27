WITH cases AS (
    SELECT DISTINCT s.subject_type AS case_type, s.subject_id AS case_id
    FROM search_requests r JOIN {subjects} s ON (r.subject_type, r.candidate_id) = (s.subject_type, s.subject_id)
    WHERE is_match
), links AS (
    SELECT 'associations' AS table_name, association_id AS row_id, source_type, source_id, target_type, target_id
    FROM associations
    UNION ALL
    SELECT table_name, link_id, owner_type, owner_id, associate_type, associate_id FROM {dated_links}
), own_links AS (
    FROM cases JOIN links ON case_type = source_type AND case_id = source_id
    UNION
    FROM cases JOIN links ON case_type = target_type AND case_id = target_id
), members AS (
    FROM (
        SELECT case_type, case_id, case_type AS subject_type, case_id AS subject_id FROM cases
        UNION SELECT case_type, case_id, source_type, source_id FROM own_links
        UNION SELECT case_type, case_id, target_type, target_id FROM own_links
    ) SEMI JOIN {subjects} USING (subject_type, subject_id)
), member_facts AS (
    SELECT *, case_type = subject_type AND case_id = subject_id AS is_own
    FROM members JOIN subject_facts USING (subject_type, subject_id)
)
SELECT case_type AS subject_type, case_id AS subject_id, table_name, row_id FROM own_links
UNION SELECT case_type, case_id, if(subject_type = 'PERSON', 'persons', 'entities'), subject_id FROM members
UNION SELECT case_type, case_id, 'subject_names', name_id FROM members JOIN subject_names USING (subject_type, subject_id)
UNION SELECT case_type, case_id, 'subject_facts', fact_id FROM member_facts WHERE is_own OR fact_kind = 'sanction'
UNION SELECT case_type, case_id, 'information_sources', info_source_id
      FROM member_facts JOIN information_sources USING (info_source_id) WHERE is_own AND fact_kind = 'source'
UNION SELECT case_type, case_id, 'association_details', detail_id
      FROM own_links JOIN association_details ON table_name = 'associations' AND association_id = row_id
