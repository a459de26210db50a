-- Current firms with a confirmed profile match; a missing website is taken from the profile.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
)
SELECT record_id, startup_linkedin_url, coalesce(startup_website_merged, website_from_linkedin) AS website
FROM firms WHERE validation_linkedin IN ('Passed', 'Corrected')
