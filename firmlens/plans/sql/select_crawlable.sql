-- Current firms whose website is worth an imprint lookup, with the host to look up.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
)
SELECT record_id,
       lower(regexp_extract(regexp_replace(regexp_replace(startup_website_merged, '^\s+|\s+$', '', 'g'),
                                           '^(?i)https?://', ''),
                            '^(?:[^@/]*@)?(?:www\.)?([^:/?]*)', 1)) AS host
FROM firms
WHERE startup_website_merged IS NOT NULL AND startup_website_status IS DISTINCT FROM 'failed to connect'
