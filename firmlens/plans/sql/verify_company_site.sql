-- Passed when a firm's website and its profile's website share the first host label.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), l AS (
    SELECT record_id, startup_website_merged AS a, website_from_linkedin AS b,
           regexp_extract(regexp_replace(regexp_replace(startup_website_merged, '^\s+|\s+$', '', 'g'), '^(?i)https?://', ''),
                          '^(?:[^@/]*@)?(?:www\.)?([^:/?.]*)', 1) AS la,
           regexp_extract(regexp_replace(regexp_replace(website_from_linkedin, '^\s+|\s+$', '', 'g'), '^(?i)https?://', ''),
                          '^(?:[^@/]*@)?(?:www\.)?([^:/?.]*)', 1) AS lb
    FROM firms
)
SELECT record_id, CASE WHEN a IS NOT NULL AND b IS NOT NULL AND la = lb THEN 'Passed' ELSE 'Failed' END AS validation
FROM l
