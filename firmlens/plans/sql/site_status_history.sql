-- Monthly website health timeline per URL.
WITH runs AS (
    SELECT *, date_trunc('month', probed_at)::DATE AS run_month,
           coalesce(error_kind = 'failed to connect', false) AS failed
    FROM probes
), winners AS (
    SELECT *, count(DISTINCT attempt) OVER (PARTITION BY url, run_month) AS n_attempts FROM runs
    QUALIFY row_number() OVER (PARTITION BY url, run_month ORDER BY failed, attempt, probe_id) = 1
), labelled AS (
    SELECT url, run_month, CASE WHEN error_kind IS NOT NULL THEN error_kind
            WHEN first_hop_code IS NULL AND status_code IN (200, 402, 403, 405, 406) THEN 'website available'
            WHEN first_hop_code IS NULL THEN CAST(status_code AS VARCHAR) || ' - ' || reason
            ELSE CAST(first_hop_code AS VARCHAR) || ' - ' || first_hop_reason END AS website_status, CAST(n_attempts AS INTEGER) AS attempts FROM winners
)
SELECT url, run_month, website_status,
       CASE WHEN lag(website_status) OVER w IS NOT NULL THEN lag(website_status) OVER w <> website_status END AS changed,
       attempts
FROM labelled WINDOW w AS (PARTITION BY url ORDER BY run_month)
