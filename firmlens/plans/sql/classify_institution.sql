-- Institution type of each distinct education institution name.
WITH lp AS (
    SELECT * FROM profiles WHERE scraped_founder_linkedin_url <> 'Scraping Unsuccessful'
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY scraped_date_last_scraped_linkedin DESC, ingested_at DESC) = 1
), cells AS (
    SELECT record_id, scraped_education AS j FROM lp
    WHERE json_valid(scraped_education) AND json_type(scraped_education) = 'OBJECT'
      AND list_bool_and(list_transform(json_keys(scraped_education),
              lambda f: json_type(json_extract(scraped_education, '$."' || f || '"')) IN ('OBJECT', 'NULL')))
), keyed AS (
    SELECT record_id, j, unnest(list_distinct(flatten(list_transform(json_keys(j),
              lambda f: coalesce(json_keys(j, '$."' || f || '"'), []::VARCHAR[]))))) AS k
    FROM cells
), edu AS (
    SELECT record_id, TRY_CAST(k AS INTEGER) AS pos, json_extract_string(j, '$."institution_name"."' || k || '"') AS institution_name,
           json_extract_string(j, '$."institution_linkedin_url"."' || k || '"') AS institution_linkedin_url, json_extract_string(j, '$."from_date"."' || k || '"') AS from_date,
           json_extract_string(j, '$."to_date"."' || k || '"') AS to_date, json_extract_string(j, '$."degree"."' || k || '"') AS degree, json_extract_string(j, '$."timeline_text"."' || k || '"') AS timeline_text,
           TRY_CAST(json_extract_string(j, '$."duration_years"."' || k || '"') AS DOUBLE) AS duration_years,
           TRY_CAST(json_extract_string(j, '$."duration_margin"."' || k || '"') AS DOUBLE) AS duration_margin, json_extract_string(j, '$."text_description"."' || k || '"') AS text_description
    FROM keyed
), names AS (
    SELECT DISTINCT institution_name FROM edu WHERE degree IS NOT NULL
)
SELECT institution_name,
       CASE WHEN institution_name IS NULL THEN NULL
            WHEN regexp_matches(lower(institution_name), 'uni|institute of technology|sciences po|école') THEN 'University'
            WHEN regexp_matches(lower(institution_name), 'fh|ph|hs|haw|htwg|hft|hfw|hdm|hfg') THEN 'Hochschule'
            ELSE 'Other/Unknown' END AS institution_type
FROM names
