WITH links AS (
    SELECT l.* FROM {dated_links} l
    JOIN {subjects} o ON (o.subject_type, o.subject_id) = (owner_type, owner_id)
    JOIN {subjects} a ON (a.subject_type, a.subject_id) = (associate_type, associate_id)
    WHERE (owner_type, owner_id) != (associate_type, associate_id)
),
ends AS (
    SELECT *, 'owner' AS link_end, owner_type AS subject_type, owner_id AS subject_id FROM links
    UNION ALL
    SELECT *, 'associate', associate_type, associate_id FROM links
),
days AS (
    SELECT DISTINCT table_name, link_id, link_end, subject_type, subject_id,
           unnest(generate_series(greatest(e.start_date, sanction_fact.start_date),
                                  least(e.end_date, sanction_fact.end_date, DATE '2025-03-01'), INTERVAL 1 DAY)) AS day
    FROM ends e JOIN subject_facts USING (subject_type, subject_id)
    WHERE fact_kind = 'sanction' AND e.start_date IS NOT NULL
)
SELECT * EXCLUDE (day), min(day)::DATE AS first_day, max(day)::DATE AS last_day, count(*) AS day_count
FROM days GROUP BY ALL
