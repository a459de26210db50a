-- Profile rows that cannot be used, one row per reason.
WITH p AS (
    SELECT DISTINCT * FROM profiles
), ok AS (
    SELECT *,
           CASE WHEN c IS NULL THEN true
                WHEN json_valid(c) AND json_type(c) = 'OBJECT' THEN list_bool_and(list_transform(json_keys(c),
                     lambda f: json_type(json_extract(c, '$."' || f || '"')) = 'OBJECT'))
                ELSE false END AS good
    FROM (SELECT record_id, scraped_date_last_scraped_linkedin AS scraped_date, scraped_founder_linkedin_url AS u,
                 'experience' AS which, scraped_experience AS c FROM p
          UNION ALL
          SELECT record_id, scraped_date_last_scraped_linkedin, scraped_founder_linkedin_url, 'education',
                 scraped_education FROM p)
)
SELECT DISTINCT record_id, scraped_date, 'capture_failed' AS reason FROM ok WHERE u = 'Scraping Unsuccessful'
UNION ALL
SELECT record_id, scraped_date, 'bad_' || which FROM ok WHERE NOT good
