SELECT (place - 1) // 100 + 1 AS page_no, place - (page_no - 1) * 100 AS row_count, start_date, association_id
FROM (
    SELECT *, row_number() OVER (ORDER BY start_date NULLS LAST, association_id) AS place, count(*) OVER () AS total
    FROM associations
)
WHERE place % 100 = 0 OR place = total
