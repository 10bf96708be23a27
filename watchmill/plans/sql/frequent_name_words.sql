WITH words AS (
    SELECT DISTINCT subject_type, name_id,
           unnest(regexp_extract_all(lower(concat_ws(' ', first_name, surname, single_string_name, entity_name)),
                                     '[\p{L}\p{Nd}]+')) AS word
    FROM subject_names
),
totals AS (SELECT subject_type, count(*) AS total FROM subject_names GROUP BY subject_type)
SELECT subject_type, word, count(*) AS count_estimate FROM words JOIN totals USING (subject_type)
GROUP BY subject_type, word, total HAVING count(*) * 200 >= total
