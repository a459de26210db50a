-- Default rules for missing firm type, maturity, region and status.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
)
SELECT record_id,
       coalesce(startup_type, 'classic') AS startup_type,
       coalesce(startup_maturity,
                CASE WHEN date_incorporation_startupdetector IS NOT NULL THEN 'incorporated' ELSE 'startup_project' END)
           AS startup_maturity,
       CASE WHEN startup_region_nuntium IS NULL THEN 'Baden-Württemberg'
            WHEN lower(startup_region_nuntium) = 'unknown' AND contains(coalesce(startup_nuts3_code, ''), 'DE1')
                THEN 'Baden-Württemberg'
            ELSE startup_region_nuntium END AS startup_region_nuntium,
       CASE WHEN startup_status IS NULL OR startup_status IN ('unknown', 'Unknown') THEN
                CASE WHEN regexp_matches(coalesce(startup_website_status, ''),
                     'failed to connect|missing url|not available|redirect error|500|404 - not found|404 - Not Found|404 not found|404 - Unknown site|503 service unavailbale')
                     THEN 'dead' ELSE 'active' END
            ELSE startup_status END AS startup_status
FROM firms
