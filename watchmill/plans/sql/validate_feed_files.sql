WITH counted AS (SELECT file_id, count(DISTINCT record_id) AS records FROM feed_records GROUP BY file_id)
SELECT file_id, file_name,
       CASE WHEN contains(file_name[2:], '.') THEN '.' || lower(string_split(file_name, '.')[-1])
            WHEN file_name IS NOT NULL THEN '' END AS extension,
       CASE WHEN file_name IS NULL THEN 'not_found'
            WHEN extension <> '.xml' THEN 'bad_extension'
            WHEN size_bytes > 10737418240 THEN 'too_large'
            ELSE 'ok' END AS verdict,
       coalesce(records, 0) AS record_count
FROM feed_files FULL JOIN counted USING (file_id)
