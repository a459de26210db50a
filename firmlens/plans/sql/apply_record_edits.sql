-- The current firms after all valid change requests in order of sending, and the firms that requests create.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), doc AS (
    SELECT edit_id, sent_at, CAST(body AS JSON) AS j FROM record_edits WHERE json_valid(body)
), ok AS (
    SELECT edit_id, sent_at, coalesce(j ->> '$.id', 'new-' || edit_id) AS target,
           (j ->> '$.id') IS NULL AS creates, j -> '$.fields' AS f
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.id'), 'NULL') IN ('VARCHAR', 'NULL') AND json_type(j, '$.fields') = 'OBJECT'
      AND len(list_filter(json_keys(j, '$.fields'), lambda c: c NOT IN ('startup_name', 'startup_website_merged',
              'startup_postal', 'startup_city', 'startup_status', 'validation_linkedin')
              OR json_type(j, '$.fields.' || c) NOT IN ('VARCHAR', 'NULL'))) = 0
      AND (coalesce(json_type(j, '$.id'), 'NULL') = 'NULL' OR (j ->> '$.id') IN (SELECT record_id FROM firms))
), base AS (
    SELECT record_id, startup_name, startup_website_merged, startup_postal, startup_city, startup_status, validation_linkedin FROM firms
    UNION ALL SELECT target, NULL, NULL, NULL, NULL, NULL, NULL FROM ok WHERE creates
), cells AS (
    SELECT * FROM base UNPIVOT INCLUDE NULLS (stored FOR col IN (
        startup_name, startup_website_merged, startup_postal, startup_city, startup_status, validation_linkedin))
), named AS (
    SELECT target, unnest(json_keys(f)) AS col, f, sent_at, edit_id FROM ok
), newest AS (
    SELECT target, col, f ->> ('$.' || col) AS v FROM named
    QUALIFY row_number() OVER (PARTITION BY target, col ORDER BY sent_at DESC, edit_id DESC) = 1
), edited AS (
    SELECT record_id, c.col, CASE WHEN n.target IS NULL THEN stored ELSE v END AS v
    FROM cells c LEFT JOIN newest n ON n.target = c.record_id AND n.col = c.col
)
SELECT record_id, max(v) FILTER (col = 'startup_name') AS startup_name,
       max(v) FILTER (col = 'startup_website_merged') AS startup_website_merged, max(v) FILTER (col = 'startup_postal') AS startup_postal,
       max(v) FILTER (col = 'startup_city') AS startup_city, max(v) FILTER (col = 'startup_status') AS startup_status,
       max(v) FILTER (col = 'validation_linkedin') AS validation_linkedin,
       (SELECT count(*) FROM ok WHERE target = record_id) AS n_edits
FROM edited GROUP BY record_id
