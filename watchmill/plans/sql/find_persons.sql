SELECT * EXCLUDE (last_updated) FROM persons
WHERE gender = 'Female' AND active_status = 'ACTIVE' AND NOT deceased
ORDER BY person_id LIMIT 100 OFFSET 20
