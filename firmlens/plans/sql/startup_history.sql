-- Per firm the longest runs of successive snapshot dates with the same name, website, place and status.
WITH calendar AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS k FROM (SELECT DISTINCT snapshot_date FROM startups)
), listed AS (
    SELECT DISTINCT record_id, snapshot_date, startup_name, startup_website_merged, startup_postal, startup_city, startup_status FROM startups
), numbered AS (
    SELECT *, k - row_number() OVER (
        PARTITION BY record_id, startup_name, startup_website_merged, startup_postal, startup_city, startup_status ORDER BY k) AS run
    FROM listed JOIN calendar USING (snapshot_date)
)
SELECT record_id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, count(*) AS n_snapshots,
       max(k) = (SELECT max(k) FROM calendar) AS is_current,
       startup_name, startup_website_merged, startup_postal, startup_city, startup_status
FROM numbered
GROUP BY record_id, run, startup_name, startup_website_merged, startup_postal, startup_city, startup_status
