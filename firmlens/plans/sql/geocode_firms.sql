-- Coordinates per current firm from its address text and the newest stored geocoder reply.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), q AS (
    SELECT record_id,
           regexp_replace(regexp_replace(coalesce(startup_street, '') || ', ' || coalesce(startup_postal, '') || ' '
                                         || coalesce(startup_city, ''), ' +', ' ', 'g'), '^[ ,]+|[ ,]+$', '', 'g')
               AS address_query
    FROM firms
), g AS (
    SELECT * FROM service_replies WHERE service = 'geocoder'
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY replied_at DESC, rank) = 1
)
SELECT record_id, address_query, g.latitude, g.longitude
FROM q LEFT JOIN g ON q.address_query = g.query AND q.address_query <> ''
