-- Change events for every pair of consecutive snapshot dates, tagged with the newer date.
WITH s AS (
    SELECT DISTINCT record_id, snapshot_date, startup_name, startup_website_merged, startup_city, startup_status,
           startup_website_status, startup_legal_status, startup_description FROM startups
), d AS (
    SELECT snapshot_date AS new_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS old_date
    FROM (SELECT DISTINCT snapshot_date FROM startups)
), cells AS (
    UNPIVOT s ON startup_name, startup_website_merged, startup_city, startup_status, startup_website_status,
       startup_legal_status, startup_description INTO NAME column_name VALUE v
), keys AS (
    SELECT DISTINCT s.record_id, s.snapshot_date, c.column_name
    FROM s, (VALUES ('startup_name'), ('startup_website_merged'), ('startup_city'), ('startup_status'),
                    ('startup_website_status'), ('startup_legal_status'), ('startup_description')) c(column_name)
), full_cells AS (
    SELECT k.record_id, k.snapshot_date, k.column_name, c.v
    FROM keys k LEFT JOIN cells c
      ON k.record_id = c.record_id AND k.snapshot_date = c.snapshot_date AND k.column_name = c.column_name
)
SELECT n.record_id, d.new_date, n.column_name, o.v AS old_value, n.v AS new_value
FROM d
JOIN full_cells o ON o.snapshot_date = d.old_date
JOIN full_cells n ON n.snapshot_date = d.new_date AND n.record_id = o.record_id AND n.column_name = o.column_name
WHERE o.v IS NOT NULL AND n.v IS DISTINCT FROM o.v
