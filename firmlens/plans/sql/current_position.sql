-- Employer and title of each founder's latest-starting job.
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
), jobs AS (
    SELECT record_id, TRY_CAST(k AS INTEGER) AS pos, json_extract_string(j, '$."institution_name"."' || k || '"') AS institution_name,
           json_extract_string(j, '$."institution_linkedin_url"."' || k || '"') AS institution_linkedin_url, json_extract_string(j, '$."from_date"."' || k || '"') AS from_date,
           json_extract_string(j, '$."to_date"."' || k || '"') AS to_date, json_extract_string(j, '$."position_title"."' || k || '"') AS position_title, json_extract_string(j, '$."location"."' || k || '"') AS location,
           json_extract_string(j, '$."timeline_text"."' || k || '"') AS timeline_text, TRY_CAST(json_extract_string(j, '$."duration_years"."' || k || '"') AS DOUBLE) AS duration_years,
           TRY_CAST(json_extract_string(j, '$."duration_margin"."' || k || '"') AS DOUBLE) AS duration_margin, json_extract_string(j, '$."text_description"."' || k || '"') AS text_description
    FROM keyed
), m AS (
    SELECT *, CASE WHEN from_date = 'Present' THEN 2024 * 12 + 6
         WHEN regexp_full_match(from_date, '[0-9]{4}') THEN CAST(from_date AS INTEGER) * 12 + 1
         WHEN regexp_full_match(from_date, '[A-Za-z]{3} [0-9]{4}') AND coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(from_date, 1, 3))), 0) > 0
             THEN CAST(substr(from_date, 5, 4) AS INTEGER) * 12 + list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(from_date, 1, 3))) END AS start_month
    FROM jobs WHERE NOT coalesce(contains(institution_name, 'Career Break'), false)
)
SELECT record_id, institution_name AS current_company, position_title AS current_position
FROM m QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY start_month DESC NULLS LAST, pos) = 1
