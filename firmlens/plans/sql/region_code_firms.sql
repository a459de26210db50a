-- NUTS3 region code per current firm from its postal code.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), lookup AS (
    SELECT code, first(nuts3 ORDER BY ord, nuts3) AS nuts3
    FROM (SELECT trim(replace(code, '''', ''), E' \t\n\r') AS code, trim(replace(nuts3, '''', ''), E' \t\n\r') AS nuts3,
                 ord FROM region_codes)
    GROUP BY code
), k AS (
    SELECT record_id, trim(startup_postal, E' \t\n\r') AS postal FROM firms
)
SELECT record_id,
       CASE WHEN postal IS NULL OR postal = '' THEN NULL WHEN l.code IS NOT NULL THEN l.nuts3
            ELSE 'no german address' END AS nuts3_code
FROM k LEFT JOIN lookup l ON k.postal = l.code
