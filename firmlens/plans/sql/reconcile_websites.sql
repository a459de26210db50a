-- Validated website per current firm from the redirect outcomes of its own and its profile's URL.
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
), o AS (
    SELECT url, error_kind, first_hop_code, final_url,
           regexp_extract(regexp_replace(coalesce(final_url, url), '^(?i)https?://', ''),
                          '^(?:[^@/]*@)?(?:www\.)?([^:/?.]*)', 1) AS label
    FROM outcome
), j AS (
    SELECT f.record_id, f.startup_website_merged AS url1, a.url AS a_url, a.error_kind AS a_err, a.final_url AS a_final,
           a.label AS a_label, b.url AS b_url, b.error_kind AS b_err, b.final_url AS b_final, b.label AS b_label,
           b.first_hop_code AS b_hop
    FROM firms f LEFT JOIN o a ON f.startup_website_merged = a.url LEFT JOIN o b ON f.website_from_linkedin = b.url
)
SELECT record_id,
       CASE WHEN a_url IS NULL OR b_url IS NULL OR a_err IS NOT NULL OR b_err IS NOT NULL THEN url1
            WHEN a_label IS DISTINCT FROM b_label AND b_hop = 301 THEN b_final
            ELSE coalesce(a_final, url1) END AS q_validation_website
FROM j
