-- Canonical company profile URL and slug per current firm.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), m AS (
    SELECT record_id, startup_linkedin_url AS u,
           regexp_extract(startup_linkedin_url,
                          'proflink\.example/company/([\pL0-9_.%-]+)', 1) AS slug,
           regexp_matches(startup_linkedin_url,
                          'proflink\.example/company/[\pL0-9_.%-]+') AS found
    FROM firms
)
SELECT record_id,
       CASE WHEN trim(u, E' \t\n\r') = '' THEN '' WHEN found THEN 'https://www.proflink.example/company/' || slug END
           AS canonical_url,
       CASE WHEN trim(u, E' \t\n\r') = '' THEN '' WHEN found THEN slug END AS slug
FROM m
