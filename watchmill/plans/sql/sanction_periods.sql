WITH days AS (
    SELECT *, coalesce(start_date - DATE '1970-01-01', -1e9) AS first_day,
              coalesce(end_date - DATE '1970-01-01', 1e9) AS last_day
    FROM {dated_sanctions}
),
gaps AS (
    SELECT *, coalesce(first_day > 1 + max(last_day) OVER earlier, true) AS begins FROM days
    WINDOW earlier AS (PARTITION BY subject_type, subject_id, reference_code ORDER BY first_day, fact_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY subject_type, subject_id, reference_code
                                     ORDER BY first_day, fact_id)::INT AS period_no
    FROM gaps
)
SELECT subject_type, subject_id, reference_code, period_no,
       first(start_date ORDER BY first_day) AS start_date, last(end_date ORDER BY last_day) AS end_date,
       count(*) AS fact_count
FROM numbered GROUP BY ALL
