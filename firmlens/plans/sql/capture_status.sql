-- Per founder: usable capture or not, last success and failure dates, failed attempts, whether to capture again.
WITH per AS (
    SELECT record_id,
           max(scraped_date_last_scraped_linkedin) FILTER (WHERE scraped_founder_linkedin_url <> 'Scraping Unsuccessful')
               AS last_success,
           max(scraped_date_last_scraped_linkedin) FILTER (WHERE scraped_founder_linkedin_url = 'Scraping Unsuccessful')
               AS last_failure,
           count(DISTINCT scraped_date_last_scraped_linkedin)
               FILTER (WHERE scraped_founder_linkedin_url = 'Scraping Unsuccessful') AS failed_captures
    FROM profiles GROUP BY record_id
)
SELECT f.founder_record_id, p.last_success IS NOT NULL AS has_capture, p.last_success, p.last_failure,
       coalesce(p.failed_captures, 0) AS failed_captures,
       p.last_success IS NULL OR coalesce(p.last_failure > p.last_success, false) AS needs_capture
FROM founders f LEFT JOIN per p ON f.founder_record_id = p.record_id
