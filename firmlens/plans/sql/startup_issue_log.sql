-- One row per current firm and failed validation rule, judged on original values.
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
), f AS (
    SELECT *, CASE WHEN regexp_matches(startup_website_merged, '^(?i)https?://') THEN startup_website_merged
                   ELSE 'https://' || startup_website_merged END AS probe_url
    FROM firms
), issues AS (
    SELECT record_id, 'address' AS rule, startup_name, NULL::VARCHAR AS detail FROM f
    WHERE startup_name IS NULL OR startup_city IS NULL OR startup_postal IS NULL OR startup_nuts3_code IS NULL
       OR startup_region_nuntium IS NULL
    UNION ALL
    SELECT record_id, 'status', startup_name, NULL FROM f
    WHERE (startup_status IS NULL OR startup_status IN ('unknown', 'Unknown'))
      AND regexp_matches(coalesce(startup_website_status, ''),
          'failed to connect|missing url|not available|redirect error|500|404 - not found|404 - Not Found|404 not found|404 - Unknown site|503 service unavailbale')
    UNION ALL
    SELECT record_id, 'founding_year', startup_name, NULL FROM f
    WHERE date_incorporation_startupdetector IS NULL OR founding_date_merged IS NULL OR startup_legal_status IS NOT NULL
    UNION ALL
    SELECT record_id, 'description', startup_name, NULL FROM f WHERE startup_description IS NULL
    UNION ALL
    SELECT f.record_id, 'redirect', f.startup_name, o.final_url FROM f JOIN outcome o ON f.probe_url = o.url
    WHERE o.first_hop_code IN (301, 308) AND starts_with(o.final_url, 'http')
)
SELECT * FROM issues
