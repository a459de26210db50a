-- Firm name split at the first legal-form word after its start.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), m AS (
    SELECT record_id, startup_name AS n,
           regexp_matches(startup_name, '(?is)^.*?[^\pL\pN_](?:gmbh|ggmbh|tgu|ug|gbr|ag|inc|ohg|kg|ltd)(?:[^\pL\pN_].*)?$')
               AS hit,
           regexp_extract(startup_name,
               '(?is)^(.*?[^\pL\pN_])((?:gmbh|ggmbh|tgu|ug|gbr|ag|inc|ohg|kg|ltd)(?:[^\pL\pN_].*)?)$', ['a', 'b']) AS p
    FROM firms
)
SELECT record_id,
       CASE WHEN n IS NULL OR trim(n, E' \t\n\r') = '' THEN NULL
            WHEN hit THEN trim(p.a, E' \t\n\r') ELSE trim(n, E' \t\n\r') END AS name,
       CASE WHEN n IS NULL OR trim(n, E' \t\n\r') = '' OR NOT hit THEN NULL ELSE p.b END AS legal_form
FROM m
