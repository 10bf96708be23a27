SELECT search_term, row_number() OVER (PARTITION BY search_term ORDER BY person_id, name_id)::INT AS row_no,
       person_id, name_id, gender, active_status, deceased, first_name, middle_name, surname, single_string_name
FROM persons JOIN subject_names ON subject_type = 'PERSON' AND subject_id = person_id,
     (VALUES ('MAR', '%mar%'), ('n d', '%n d%'), ('k_l%sen', '%k_l%sen%')) t (search_term, pattern)
WHERE lower(first_name) LIKE pattern OR lower(surname) LIKE pattern OR lower(single_string_name) LIKE pattern
   OR lower(concat(first_name, ' ', surname)) LIKE pattern
QUALIFY row_no <= 100
