-- Join keys of each current firm's website.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), u AS (
    SELECT record_id, regexp_replace(startup_website_merged, '^\s+|\s+$', '', 'g') AS u
    FROM firms WHERE startup_website_merged IS NOT NULL
), k AS (
    SELECT record_id, u, regexp_replace(u, '^(?i)https?://', '') AS without_scheme FROM u
), d AS (
    SELECT *, regexp_extract(without_scheme, '^(?:www\.)?([^/]*)', 1) AS domain FROM k
), h AS (
    SELECT *, regexp_extract(domain, '^(?:[^@]*@)?([^:]*)', 1) AS host FROM d
)
SELECT record_id,
       CASE WHEN regexp_matches(u, '^(?i)https?://') THEN u ELSE 'https://' || u END AS with_scheme,
       without_scheme, domain, host, regexp_extract(host, '^([^.]*)', 1) AS first_label
FROM h
