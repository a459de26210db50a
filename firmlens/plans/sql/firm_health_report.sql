-- Current firms per region, website status label and imputed status.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), runs AS (
    SELECT *, date_trunc('month', probed_at)::DATE AS run_month,
           coalesce(error_kind = 'failed to connect', false) AS failed
    FROM probes
), outcome AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_month DESC, failed, attempt, probe_id) = 1
), status AS (
    SELECT url, CASE WHEN error_kind IS NOT NULL THEN error_kind
            WHEN first_hop_code IS NULL AND status_code IN (200, 402, 403, 405, 406) THEN 'website available'
            WHEN first_hop_code IS NULL THEN CAST(status_code AS VARCHAR) || ' - ' || reason
            ELSE CAST(first_hop_code AS VARCHAR) || ' - ' || first_hop_reason END AS website_status FROM outcome
), f AS (
    SELECT CASE WHEN startup_region_nuntium IS NULL THEN 'Baden-Württemberg'
                WHEN lower(startup_region_nuntium) = 'unknown' AND contains(coalesce(startup_nuts3_code, ''), 'DE1')
                    THEN 'Baden-Württemberg'
                ELSE startup_region_nuntium END AS region,
           coalesce(s.website_status, 'unprobed') AS website_status,
           CASE WHEN startup_status IS NULL OR startup_status IN ('unknown', 'Unknown') THEN
                CASE WHEN regexp_matches(coalesce(startup_website_status, ''),
                     'failed to connect|missing url|not available|redirect error|500|404 - not found|404 - Not Found|404 not found|404 - Unknown site|503 service unavailbale')
                     THEN 'dead' ELSE 'active' END
                ELSE startup_status END AS status
    FROM firms LEFT JOIN status s ON firms.startup_website_merged = s.url
)
SELECT region, website_status, status, count(*) AS n_firms FROM f GROUP BY ALL
