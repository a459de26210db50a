-- Per firm, its row from the latest snapshot with every column as stored.
SELECT record_id, snapshot_date, loaded_at, startup_name, startup_legal_status, startup_type,
       startup_website_merged, website_from_linkedin, startup_linkedin_url, startup_region_nuntium, startup_street,
       startup_postal, startup_city, startup_nuts3_code, startup_maturity, startup_status, startup_website_status,
       date_incorporation_startupdetector, founding_date_merged, startup_description, validation_linkedin, data_source
FROM startups
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
