-- Whether each founder ever worked at a location whose geocoded address lies outside Germany.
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
), j AS (
    SELECT * FROM jobs WHERE NOT coalesce(contains(institution_name, 'Career Break'), false)
), g AS (
    SELECT * FROM geocodes QUALIFY row_number() OVER (PARTITION BY query ORDER BY geocoded_at DESC) = 1
), hits AS (
    SELECT j.record_id, g.address
    FROM j LEFT JOIN g ON j.location = g.query
           AND NOT regexp_matches(lower(j.location), 'remote|hybrid')
)
SELECT record_id,
       CASE WHEN coalesce(bool_or(address IS NOT NULL AND NOT contains(address, 'Deutschland')), false)
            THEN 'has_worked_abroad' ELSE 'has_not_worked_abroad' END AS p_worked_abroad
FROM hits GROUP BY record_id
