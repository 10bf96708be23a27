WITH facts AS (SELECT *, subject_type || ' ' || subject_id AS subject FROM {dated_sanctions}),
months AS (
    SELECT reference_code,
           unnest(generate_series(date_trunc('month', min(start_date)), TIMESTAMP '2025-02-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM facts GROUP BY reference_code
)
SELECT reference_code, month_start,
       count(DISTINCT subject) FILTER (start_date BETWEEN month_start AND last_day(month_start)) AS started,
       count(DISTINCT subject) FILTER (end_date BETWEEN month_start AND last_day(month_start)) AS ended,
       count(DISTINCT subject) FILTER (coalesce(start_date <= last_day(month_start), true)
                                       AND coalesce(end_date >= last_day(month_start), true)) AS in_force
FROM months JOIN facts USING (reference_code) GROUP BY ALL
