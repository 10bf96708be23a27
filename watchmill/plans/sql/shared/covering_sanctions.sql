SELECT subject_type, subject_id, sanction_fact.reference_code, sanction_fact.start_date
FROM subject_facts JOIN {subjects} s USING (subject_type, subject_id)
WHERE fact_kind = 'sanction'
  AND coalesce(sanction_fact.start_date <= DATE '2025-03-01', true)
  AND coalesce(sanction_fact.end_date >= DATE '2025-03-01', true)
