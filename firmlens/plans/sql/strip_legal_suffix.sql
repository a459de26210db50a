-- Trailing legal form moved from the firm name into the legal status.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), m AS (
    SELECT record_id, startup_name, startup_legal_status,
           regexp_extract(startup_name, '(?s)^(.*) (GmbH|gmbH|gmbh|gGmbH|ggmbH|ggmbh|AG|Inc|inc|GbR|Ltd|UG|e\.V\.)$',
                          ['base', 'suffix']) AS p,
           regexp_matches(startup_name, '(?s)^(.*) (GmbH|gmbH|gmbh|gGmbH|ggmbH|ggmbh|AG|Inc|inc|GbR|Ltd|UG|e\.V\.)$')
               AS hit
    FROM firms
)
SELECT record_id,
       CASE WHEN hit THEN p.base ELSE startup_name END AS startup_name,
       CASE WHEN hit THEN p.suffix ELSE startup_legal_status END AS startup_legal_status
FROM m
