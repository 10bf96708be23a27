SELECT name_id, subject_type, subject_id, is_primary,
       nullif(trim(regexp_replace(
           CASE WHEN subject_type <> 'PERSON' THEN entity_name
                WHEN regexp_matches(concat(first_name, surname), '[^ \t\r\n]') THEN concat(first_name, ' ', surname)
                ELSE single_string_name END, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS full_name
FROM subject_names
