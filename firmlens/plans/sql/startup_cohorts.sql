-- Per founding year and snapshot date: firms listed, active, dead, newly dead and gone.
WITH s AS (
    SELECT record_id, snapshot_date, founding_date_merged,
           CASE WHEN startup_status IS NULL OR startup_status IN ('unknown', 'Unknown') THEN
                CASE WHEN regexp_matches(coalesce(startup_website_status, ''),
                     'failed to connect|missing url|not available|redirect error|500|404 - not found|404 - Not Found|404 not found|404 - Unknown site|503 service unavailbale')
                     THEN 'dead' ELSE 'active' END
                ELSE startup_status END AS status
    FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id, snapshot_date) = 1
), firm AS (
    SELECT record_id, TRY_CAST(regexp_extract(arg_max(coalesce(founding_date_merged, ''), snapshot_date), '^[0-9]{4}') AS INTEGER) AS cohort
    FROM s GROUP BY record_id
), d AS (
    SELECT snapshot_date AS day, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before
    FROM (SELECT DISTINCT snapshot_date FROM startups)
), cells AS (
    SELECT f.cohort, d.day, now.status AS now, was.status AS was
    FROM firm f CROSS JOIN d
    LEFT JOIN s now ON now.record_id = f.record_id AND now.snapshot_date = d.day
    LEFT JOIN s was ON was.record_id = f.record_id AND was.snapshot_date = d.before
)
SELECT cohort, day AS snapshot_date, count(now) AS n_firms, count(*) FILTER (now = 'active') AS n_active,
       count(*) FILTER (now = 'dead') AS n_dead, count(*) FILTER (now = 'dead' AND was <> 'dead') AS n_turned_dead,
       count(*) FILTER (now IS NULL) AS n_gone
FROM cells WHERE now IS NOT NULL OR was IS NOT NULL
GROUP BY ALL
