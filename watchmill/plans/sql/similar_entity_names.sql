WITH names AS (SELECT DISTINCT lower(full_name) AS name FROM {full_names} WHERE subject_type = 'ENTITY'),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substring(name, place, 3) AS gram
          FROM (SELECT name, unnest(range(1, length(name) - 1)) AS place FROM names))
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
