-- Snapshots merged in date order; a null incoming value never clears a stored one.
SELECT record_id,
       arg_max(startup_name, snapshot_date) FILTER (WHERE startup_name IS NOT NULL) AS startup_name,
       arg_max(startup_website_merged, snapshot_date) FILTER (WHERE startup_website_merged IS NOT NULL)
           AS startup_website_merged,
       arg_max(startup_city, snapshot_date) FILTER (WHERE startup_city IS NOT NULL) AS startup_city,
       arg_max(startup_postal, snapshot_date) FILTER (WHERE startup_postal IS NOT NULL) AS startup_postal,
       arg_max(startup_status, snapshot_date) FILTER (WHERE startup_status IS NOT NULL) AS startup_status,
       arg_max(startup_website_status, snapshot_date) FILTER (WHERE startup_website_status IS NOT NULL)
           AS startup_website_status,
       arg_max(startup_legal_status, snapshot_date) FILTER (WHERE startup_legal_status IS NOT NULL)
           AS startup_legal_status,
       arg_max(startup_description, snapshot_date) FILTER (WHERE startup_description IS NOT NULL)
           AS startup_description,
       max(snapshot_date) AS last_snapshot_date
FROM startups GROUP BY record_id
