WITH members AS (
    SELECT DISTINCT subject_type, subject_id, is_listed,
           CASE fact_kind WHEN 'address' THEN address_fact.country_code
                          WHEN 'birth_place' THEN birth_place_fact.country_code END AS country_code
    FROM subject_facts JOIN {subjects} s USING (subject_type, subject_id)
    LEFT JOIN {listed} l USING (subject_type, subject_id)
)
SELECT country_code, label AS subject_type, entry_name AS country_name, count(*) AS subject_count,
       count(is_listed) AS listed_count, count(is_listed) / count(*) AS listed_share
FROM (SELECT *, unnest([subject_type, 'ALL']) AS label FROM members WHERE country_code IS NOT NULL)
LEFT JOIN code_lists ON list_name = 'country' AND code = country_code
GROUP BY country_code, label, entry_name
