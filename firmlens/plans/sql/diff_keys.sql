-- Firms present in only one of the two latest snapshots.
WITH dates AS (
    SELECT DISTINCT snapshot_date FROM startups ORDER BY snapshot_date DESC LIMIT 2
), d AS (
    SELECT max(snapshot_date) AS new_date, min(snapshot_date) AS old_date FROM dates
), o AS (
    SELECT DISTINCT record_id FROM startups, d WHERE snapshot_date = d.old_date
), n AS (
    SELECT DISTINCT record_id FROM startups, d WHERE snapshot_date = d.new_date
)
SELECT record_id, 'added' AS side FROM n WHERE record_id NOT IN (SELECT record_id FROM o)
UNION ALL
SELECT record_id, 'removed' FROM o WHERE record_id NOT IN (SELECT record_id FROM n)
