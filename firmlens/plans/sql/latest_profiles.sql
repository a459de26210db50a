-- Each founder's latest successful profile capture.
WITH lp AS (
    SELECT * FROM profiles WHERE scraped_founder_linkedin_url <> 'Scraping Unsuccessful'
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY scraped_date_last_scraped_linkedin DESC, ingested_at DESC) = 1
)
SELECT record_id, scraped_founder_linkedin_url, scraped_experience, scraped_education, scraped_about,
       scraped_location, scraped_skills, scraped_date_last_scraped_linkedin
FROM lp
