-- Change events between the two latest snapshots, one per firm and changed tracked column.
WITH dates AS (
    SELECT DISTINCT snapshot_date FROM startups ORDER BY snapshot_date DESC LIMIT 2
), d AS (
    SELECT max(snapshot_date) AS new_date, min(snapshot_date) AS old_date FROM dates
), s AS (
    SELECT DISTINCT record_id, snapshot_date, startup_name, startup_website_merged, startup_city, startup_status,
           startup_website_status, startup_legal_status, startup_description FROM startups
), o AS (
    UNPIVOT (SELECT s.* EXCLUDE (snapshot_date) FROM s, d WHERE snapshot_date = d.old_date)
    ON startup_name, startup_website_merged, startup_city, startup_status, startup_website_status,
       startup_legal_status, startup_description INTO NAME column_name VALUE old_value
), n AS (
    SELECT s.record_id, c.column_name, c.new_value
    FROM s, d, (VALUES ('startup_name'), ('startup_website_merged'), ('startup_city'), ('startup_status'),
                       ('startup_website_status'), ('startup_legal_status'), ('startup_description')) c0(column_name),
         LATERAL (SELECT c0.column_name AS column_name,
                         CASE c0.column_name WHEN 'startup_name' THEN s.startup_name
                              WHEN 'startup_website_merged' THEN s.startup_website_merged
                              WHEN 'startup_city' THEN s.startup_city WHEN 'startup_status' THEN s.startup_status
                              WHEN 'startup_website_status' THEN s.startup_website_status
                              WHEN 'startup_legal_status' THEN s.startup_legal_status
                              ELSE s.startup_description END AS new_value) c
    WHERE s.snapshot_date = d.new_date
)
SELECT o.record_id, o.column_name, o.old_value, n.new_value, o.column_name AS update_type
FROM o JOIN n ON o.record_id = n.record_id AND o.column_name = n.column_name
WHERE n.new_value IS DISTINCT FROM o.old_value
