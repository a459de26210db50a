-- Address and profile link per host from its newest imprint reply.
WITH latest AS (
    SELECT * FROM imprints
    QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY fetched_at DESC, body DESC) = 1
), p AS (
    SELECT hostname, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM latest
), r AS (
    SELECT hostname,
           CASE WHEN json_type(j, '$.results') = 'ARRAY' AND json_array_length(j, '$.results') > 0 THEN true ELSE false END
               AS has,
           CASE WHEN json_type(j, '$.social_links') = 'ARRAY'
                THEN from_json(json_extract(j, '$.social_links'), '["VARCHAR"]') END AS links,
           j
    FROM p
)
SELECT hostname,
       CASE WHEN has THEN json_extract_string(j, '$.results[0].street') END AS street,
       CASE WHEN has THEN coalesce(json_extract_string(j, '$.results[0].zip'), '') END AS postal,
       CASE WHEN has THEN json_extract_string(j, '$.results[0].city') END AS city,
       list_filter(links, lambda s: regexp_matches(s, '^(?:https?:)?//(?:\w+\.)?proflink\.example/(?:company|school)/'))[1]
           AS profile_url
FROM r
