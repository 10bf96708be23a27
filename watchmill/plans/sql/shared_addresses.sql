WITH used AS (
    SELECT DISTINCT subject_type, subject_id, is_listed, address_fact.country_code,
           trim(regexp_replace(lower(address_fact.city), '[ \t\r\n]+', ' ', 'g'), ' ') AS city,
           trim(regexp_replace(lower(address_fact.address_line), '[ \t\r\n]+', ' ', 'g'), ' ') AS address_line
    FROM subject_facts JOIN {subjects} s USING (subject_type, subject_id)
    LEFT JOIN {listed} l USING (subject_type, subject_id)
    WHERE fact_kind = 'address'
)
SELECT country_code, city, address_line, count(*) FILTER (subject_type = 'PERSON') AS person_count,
       count(*) FILTER (subject_type = 'ENTITY') AS entity_count, count(is_listed) AS listed_count
FROM used WHERE country_code IS NOT NULL AND city <> '' AND address_line <> ''
GROUP BY ALL HAVING count(*) > 1
