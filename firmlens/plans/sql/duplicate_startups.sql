-- Groups of current firms with the same name key that share a profile slug or a website host, chains included.
WITH RECURSIVE firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), k AS (
    SELECT record_id,
           lower(array_to_string(list_filter(regexp_split_to_array(startup_name, '\s+'),
               lambda w: w <> '' AND lower(w) NOT IN ('gmbh', 'ug', '(haftungsbeschränkt)', 'gbr', 'ag', 'kg')), ' ')) AS name,
           lower(regexp_extract(startup_linkedin_url, 'proflink\.example/company/([\pL0-9_.%-]+)', 1)) AS slug,
           lower(regexp_extract(regexp_extract(regexp_replace(trim(startup_website_merged, E' \t\n\r'), '^https?://', '', 'i'),
               '^(?:www\.)?([^/]*)', 1), '^(?:[^@]*@)?([^:]*)', 1)) AS host
    FROM firms
), e AS (
    SELECT a.record_id AS a, b.record_id AS b
    FROM k a JOIN k b ON a.name = b.name AND a.name <> '' AND a.record_id <> b.record_id
        AND ((a.slug = b.slug AND a.slug <> '') OR (a.host = b.host AND a.host <> ''))
), reach AS (
    SELECT a AS record_id, b AS other FROM e
    UNION SELECT r.record_id, e.b FROM reach r JOIN e ON r.other = e.a
)
SELECT record_id, least(record_id, min(other)) AS group_id, count(DISTINCT other) AS n_firms
FROM (SELECT * FROM reach UNION SELECT record_id, record_id FROM reach)
GROUP BY record_id
