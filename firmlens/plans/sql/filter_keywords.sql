-- Current firms whose description mentions a keyword as a whole word.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), m AS (
    SELECT record_id, list_filter(['platform', 'energy', 'software'], lambda w: regexp_matches(startup_description,
               '(?i)(?:^|[^\pL\pN_])' || w || '(?:[^\pL\pN_]|$)')) AS matched
    FROM firms WHERE startup_description IS NOT NULL
)
SELECT record_id, matched FROM m WHERE len(matched) > 0
