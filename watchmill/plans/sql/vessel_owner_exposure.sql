WITH stored AS (FROM {subjects} s LEFT JOIN {listed} l USING (subject_type, subject_id) WHERE subject_type = 'ENTITY'),
owners AS (SELECT lower(full_name) AS owner, stored.* FROM {full_names} n JOIN stored USING (subject_type, subject_id))
SELECT fact_id, v.subject_id AS entity_id, count(DISTINCT o.subject_id) AS owner_count, min(o.subject_id) AS owner_id,
       count(o.is_listed) > 0 AS owner_listed, count(v.is_listed) > 0 AS vessel_listed
FROM subject_facts JOIN stored v USING (subject_type, subject_id)
LEFT JOIN owners o ON owner = trim(regexp_replace(lower(vessel_fact.vessel_owner), '[ \t\r\n]+', ' ', 'g'), ' ')
WHERE fact_kind = 'vessel' GROUP BY fact_id, v.subject_id
