-- Search texts of current firms without a profile URL that have no stored search.
WITH firms AS (
    SELECT * FROM startups QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), wanted AS (
    SELECT array_to_string(list_filter(regexp_split_to_array(startup_name, '\s+'),
               lambda w: w <> '' AND w NOT IN ('GmbH', 'UG', '(haftungsbeschränkt)', 'Gbr')), ' ') AS search_name
    FROM firms WHERE startup_linkedin_url IS NULL OR regexp_full_match(startup_linkedin_url, '\s*')
)
SELECT search_name, count(*) AS n_firms FROM wanted
WHERE search_name <> '' AND search_name NOT IN (SELECT query FROM service_replies WHERE service = 'search')
GROUP BY search_name
