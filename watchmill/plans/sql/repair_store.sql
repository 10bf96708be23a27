WITH links AS (
    SELECT 'associations' AS table_name, association_id AS row_id,
           source_type, source_id, target_type, target_id, relationship_code
    FROM associations
    UNION ALL
    SELECT table_name, link_id, owner_type, owner_id, associate_type, associate_id, relationship_code FROM {dated_links}
),
judged_links AS (
    SELECT table_name, row_id,
           EXISTS (FROM {subjects} WHERE subject_type = source_type AND subject_id = source_id)
               AND EXISTS (FROM {subjects} WHERE subject_type = target_type AND subject_id = target_id) AS is_sound,
           CASE WHEN relationship_code IS NULL THEN row_id ELSE min(row_id) OVER same END AS first_id
    FROM links
    WINDOW same AS (PARTITION BY table_name, source_type, source_id, target_type, target_id, relationship_code)
),
sources AS (
    SELECT info_source_id, min(info_source_id) OVER (PARTITION BY source_name) AS first_id FROM information_sources
),
children AS (
    SELECT *, EXISTS (FROM {subjects} s WHERE s.subject_type = c.subject_type AND s.subject_id = c.subject_id)
              AS is_owned
    FROM (SELECT 'subject_names', name_id, subject_type, subject_id, false, NULL FROM subject_names
          UNION ALL
          SELECT 'subject_facts', fact_id, subject_type, subject_id, fact_kind = 'source', info_source_id
          FROM subject_facts) c (table_name, row_id, subject_type, subject_id, is_citation, info_source_id)
),
judged (table_name, row_id, is_sound, first_id, new_target) AS (
    SELECT *, NULL::BIGINT FROM judged_links
    UNION ALL
    SELECT 'information_sources', info_source_id, true, first_id, NULL FROM sources
    UNION ALL
    SELECT table_name, row_id, is_owned, row_id, NULL FROM children WHERE NOT is_citation
    UNION ALL
    SELECT table_name, row_id, is_owned AND first_id IS NOT NULL,
           min(row_id) OVER (PARTITION BY subject_type, subject_id, first_id), nullif(first_id, info_source_id)
    FROM children LEFT JOIN sources USING (info_source_id) WHERE is_citation
    UNION ALL
    SELECT 'association_details', detail_id, is_sound IS TRUE, detail_id, nullif(first_id, association_id)
    FROM association_details LEFT JOIN judged_links ON table_name = 'associations' AND row_id = association_id
)
SELECT table_name, row_id,
       CASE WHEN NOT is_sound THEN 'orphan' WHEN first_id < row_id THEN 'merged'
            WHEN new_target IS NOT NULL THEN 'repointed' END AS outcome,
       CASE outcome WHEN 'merged' THEN first_id WHEN 'repointed' THEN new_target END AS kept_id
FROM judged WHERE outcome IS NOT NULL
