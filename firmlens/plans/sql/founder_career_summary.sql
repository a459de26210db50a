-- One row per founder: profile present, years worked, current job and experience abroad.
WITH lp AS (
    SELECT * FROM profiles WHERE scraped_founder_linkedin_url <> 'Scraping Unsuccessful'
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY scraped_date_last_scraped_linkedin DESC, ingested_at DESC) = 1
), cells AS (
    SELECT record_id, scraped_experience AS j FROM lp
    WHERE json_valid(scraped_experience) AND json_type(scraped_experience) = 'OBJECT'
      AND list_bool_and(list_transform(json_keys(scraped_experience),
              lambda f: json_type(json_extract(scraped_experience, '$."' || f || '"')) IN ('OBJECT', 'NULL')))
), keyed AS (
    SELECT record_id, j, unnest(list_distinct(flatten(list_transform(json_keys(j),
              lambda f: coalesce(json_keys(j, '$."' || f || '"'), []::VARCHAR[]))))) AS k
    FROM cells
), h AS (
    SELECT record_id, TRY_CAST(k AS INTEGER) AS pos, json_extract_string(j, '$."institution_name"."' || k || '"') AS institution_name,
           json_extract_string(j, '$."institution_linkedin_url"."' || k || '"') AS institution_linkedin_url, json_extract_string(j, '$."from_date"."' || k || '"') AS from_date,
           json_extract_string(j, '$."to_date"."' || k || '"') AS to_date, json_extract_string(j, '$."position_title"."' || k || '"') AS position_title, json_extract_string(j, '$."location"."' || k || '"') AS location,
           json_extract_string(j, '$."timeline_text"."' || k || '"') AS timeline_text, TRY_CAST(json_extract_string(j, '$."duration_years"."' || k || '"') AS DOUBLE) AS duration_years,
           TRY_CAST(json_extract_string(j, '$."duration_margin"."' || k || '"') AS DOUBLE) AS duration_margin, json_extract_string(j, '$."text_description"."' || k || '"') AS text_description
    FROM keyed
), m AS (
    SELECT record_id, CASE WHEN from_date = 'Present' THEN 2024 * 12 + 6
         WHEN regexp_full_match(from_date, '[0-9]{4}') THEN CAST(from_date AS INTEGER) * 12 + 1
         WHEN regexp_full_match(from_date, '[A-Za-z]{3} [0-9]{4}') AND coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(from_date, 1, 3))), 0) > 0
             THEN CAST(substr(from_date, 5, 4) AS INTEGER) * 12 + list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(from_date, 1, 3))) END AS s,
           CASE WHEN to_date IS NULL THEN CASE WHEN from_date = 'Present' THEN 2024 * 12 + 6
         WHEN regexp_full_match(from_date, '[0-9]{4}') THEN CAST(from_date AS INTEGER) * 12 + 1
         WHEN regexp_full_match(from_date, '[A-Za-z]{3} [0-9]{4}') AND coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(from_date, 1, 3))), 0) > 0
             THEN CAST(substr(from_date, 5, 4) AS INTEGER) * 12 + list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(from_date, 1, 3))) END ELSE CASE WHEN to_date = 'Present' THEN 2024 * 12 + 6
         WHEN regexp_full_match(to_date, '[0-9]{4}') THEN CAST(to_date AS INTEGER) * 12 + 1
         WHEN regexp_full_match(to_date, '[A-Za-z]{3} [0-9]{4}') AND coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(to_date, 1, 3))), 0) > 0
             THEN CAST(substr(to_date, 5, 4) AS INTEGER) * 12 + list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(to_date, 1, 3))) END END AS e
    FROM h WHERE NOT coalesce(contains(institution_name, 'Career Break'), false)
), bad AS (
    SELECT record_id, bool_or(s IS NULL OR e IS NULL) AS bad FROM m GROUP BY record_id
), cov AS (
    SELECT record_id, count(DISTINCT mm) AS n
    FROM (SELECT record_id, unnest(range(s, e)) AS mm FROM m WHERE s IS NOT NULL AND e IS NOT NULL)
    GROUP BY record_id
), work AS (
    SELECT b.record_id, CASE WHEN b.bad THEN 0.0 ELSE coalesce(c.n, 0) / 12.0 END AS total_work_time
    FROM bad b LEFT JOIN cov c ON b.record_id = c.record_id
), j AS (
    SELECT * FROM h WHERE NOT coalesce(contains(institution_name, 'Career Break'), false)
), cur AS (
    SELECT record_id, institution_name AS current_company, position_title AS current_position
    FROM (SELECT *, CASE WHEN from_date = 'Present' THEN 2024 * 12 + 6
         WHEN regexp_full_match(from_date, '[0-9]{4}') THEN CAST(from_date AS INTEGER) * 12 + 1
         WHEN regexp_full_match(from_date, '[A-Za-z]{3} [0-9]{4}') AND coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(from_date, 1, 3))), 0) > 0
             THEN CAST(substr(from_date, 5, 4) AS INTEGER) * 12 + list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(from_date, 1, 3))) END AS start_month FROM j)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY start_month DESC NULLS LAST, pos) = 1
), g AS (
    SELECT * FROM geocodes QUALIFY row_number() OVER (PARTITION BY query ORDER BY geocoded_at DESC) = 1
), abroad AS (
    SELECT j.record_id,
           CASE WHEN coalesce(bool_or(g.address IS NOT NULL AND NOT contains(g.address, 'Deutschland')), false)
                THEN 'has_worked_abroad' ELSE 'has_not_worked_abroad' END AS p_worked_abroad
    FROM j LEFT JOIN g ON j.location = g.query AND NOT regexp_matches(lower(j.location), 'remote|hybrid')
    GROUP BY j.record_id
)
SELECT f.founder_record_id, lp.record_id IS NOT NULL AS has_profile, work.total_work_time, cur.current_company,
       cur.current_position, abroad.p_worked_abroad
FROM founders f
LEFT JOIN lp ON f.founder_record_id = lp.record_id
LEFT JOIN work ON f.founder_record_id = work.record_id
LEFT JOIN cur ON f.founder_record_id = cur.record_id
LEFT JOIN abroad ON f.founder_record_id = abroad.record_id
