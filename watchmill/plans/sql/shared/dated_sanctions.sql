SELECT fact_id, subject_type, subject_id, sanction_fact.reference_code, sanction_fact.start_date, sanction_fact.end_date
FROM subject_facts
WHERE fact_kind = 'sanction' AND subject_id IS NOT NULL AND sanction_fact.reference_code IS NOT NULL
  AND coalesce(sanction_fact.start_date <= sanction_fact.end_date, true)
