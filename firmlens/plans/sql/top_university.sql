-- The university most employee cards of a company name.
WITH pages AS (
    SELECT * FROM company_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, len(employees) DESC, name DESC NULLS LAST) = 1
), cards AS (
    SELECT url, unnest(employees).university AS u FROM pages
), counts AS (
    SELECT url, u, count(*) AS n FROM cards WHERE u IS NOT NULL GROUP BY url, u
), best AS (
    SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY url ORDER BY n DESC, u) = 1
)
SELECT p.url, b.u AS main_university, coalesce(b.n, 0) AS n_cards FROM pages p LEFT JOIN best b ON p.url = b.url
