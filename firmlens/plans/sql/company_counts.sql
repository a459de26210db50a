-- Follower count and stated headcount per company profile.
WITH pages AS (
    SELECT * FROM company_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, len(employees) DESC, name DESC NULLS LAST) = 1
), f AS (
    SELECT url, members_text, list_filter(summary_items, lambda s: contains(s, 'followers'))[1] AS item FROM pages
), p AS (
    SELECT *, regexp_extract(item, '(?i)([0-9][0-9,]*(?:\.[0-9]+)?)\s*([KM]?)\s*followers', ['n', 'u']) AS m FROM f
)
SELECT url,
       TRY_CAST(replace(m.n, ',', '') AS DOUBLE)
           * CASE upper(m.u) WHEN 'K' THEN 1000.0 WHEN 'M' THEN 1000000.0 ELSE 1.0 END AS followers,
       TRY_CAST(nullif(regexp_replace(members_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS n_employees
FROM p
