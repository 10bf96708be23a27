SELECT search_term, subject_type, subject_id, name_id
FROM subject_names SEMI JOIN {subjects} USING (subject_type, subject_id),
     (SELECT unnest(['dorsen', 'TRADING', 'É', 'n d', 'k_l%sen', 'q', '100%', 'a\']) AS search_term)
WHERE if(subject_type = 'PERSON',
         lower(concat(first_name, ' ', surname)) LIKE '%' || lower(search_term) || '%'
             OR lower(single_string_name) LIKE '%' || lower(search_term) || '%',
         lower(entity_name) LIKE '%' || lower(search_term) || '%')
