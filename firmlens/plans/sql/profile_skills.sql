-- Skills of each latest profile, one row per list position.
WITH lp AS (
    SELECT * FROM profiles WHERE scraped_founder_linkedin_url <> 'Scraping Unsuccessful'
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY scraped_date_last_scraped_linkedin DESC, ingested_at DESC) = 1
), l AS (
    SELECT record_id, regexp_extract_all(scraped_skills, '''([^'']*)''|"([^"]*)"') AS items FROM lp
    WHERE scraped_skills IS NOT NULL AND scraped_skills NOT IN ('None given', '[]')
)
SELECT record_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
       regexp_replace(unnest(items), '^[''"]|[''"]$', '', 'g') AS skill
FROM l
