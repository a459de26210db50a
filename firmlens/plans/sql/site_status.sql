-- Website status label and alternative URL per probed URL from its latest monthly run.
WITH runs AS (
    SELECT *, date_trunc('month', probed_at)::DATE AS run_month,
           coalesce(error_kind = 'failed to connect', false) AS failed
    FROM probes
), outcome AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY run_month DESC, failed, attempt, probe_id) = 1
)
SELECT url, CASE WHEN error_kind IS NOT NULL THEN error_kind
            WHEN first_hop_code IS NULL AND status_code IN (200, 402, 403, 405, 406) THEN 'website available'
            WHEN first_hop_code IS NULL THEN CAST(status_code AS VARCHAR) || ' - ' || reason
            ELSE CAST(first_hop_code AS VARCHAR) || ' - ' || first_hop_reason END AS website_status,
       CASE WHEN first_hop_code IS NOT NULL THEN final_url ELSE '' END AS alternative_website, run_month
FROM outcome
