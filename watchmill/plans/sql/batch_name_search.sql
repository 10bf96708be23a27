WITH requests AS (
    SELECT DISTINCT request_id, subject_type,
           nullif(trim(regexp_replace(lower(name_text), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS term
    FROM search_requests
),
spellings AS (
    SELECT subject_type, subject_id,
           unnest(if(subject_type = 'PERSON', [single_string_name, concat(first_name, ' ', surname)], [entity_name]))
               AS spelling
    FROM subject_names JOIN {subjects} s USING (subject_type, subject_id)
),
texts AS MATERIALIZED (
    SELECT *, trim(regexp_replace(lower(spelling), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded FROM spellings
)
SELECT request_id, count(DISTINCT subject_id) AS hit_count, min(subject_id) AS first_subject_id
FROM requests r LEFT JOIN texts t ON t.subject_type = r.subject_type AND contains(folded, term)
GROUP BY request_id
