SELECT DISTINCT subject_type, subject_id, true AS is_listed FROM {covering_sanctions}
