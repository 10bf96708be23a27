WITH named AS (SELECT subject_type, subject_id, bool_or(is_primary) AS has_name FROM subject_names GROUP BY ALL),
known AS (
    SELECT subject_type, subject_id,
           bool_or(fact_kind = 'description') AS has_description,
           bool_or(fact_kind = 'date' AND date_fact.date_year IS NOT NULL) AS has_date,
           bool_or(fact_kind = 'address' AND address_fact.country_code IS NOT NULL
                   OR fact_kind = 'birth_place' AND birth_place_fact.country_code IS NOT NULL) AS has_country,
           bool_or(fact_kind = 'source' AND source_name IS NOT NULL) AS has_source
    FROM subject_facts LEFT JOIN information_sources USING (info_source_id) GROUP BY ALL
)
SELECT subject_type, subject_id,
       if(has_name, [], ['primary_name']) || if(has_description, [], ['description']) || if(has_date, [], ['date'])
       || if(has_country, [], ['country']) || if(has_source, [], ['source']) AS gaps
FROM {subjects} s LEFT JOIN named USING (subject_type, subject_id) LEFT JOIN known USING (subject_type, subject_id)
WHERE len(gaps) > 0
