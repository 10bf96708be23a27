SELECT a.* FROM {named_links} a
JOIN {subjects} s ON s.subject_type = a.source_type AND s.subject_id = a.source_id
JOIN {subjects} t ON t.subject_type = a.target_type AND t.subject_id = a.target_id
