-- Newest imprint reply per host that is not valid JSON.
WITH latest AS (
    SELECT * FROM imprints
    QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY fetched_at DESC, body DESC) = 1
)
SELECT hostname, body FROM latest WHERE NOT json_valid(body) OR json_type(body) <> 'OBJECT'
