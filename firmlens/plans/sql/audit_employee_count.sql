-- Company profiles whose captured employee cards disagree with the stated member count.
WITH pages AS (
    SELECT * FROM company_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, len(employees) DESC, name DESC NULLS LAST) = 1
), c AS (
    SELECT url, TRY_CAST(nullif(regexp_replace(members_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS stated,
           CAST(len(employees) AS BIGINT) AS captured
    FROM pages
)
SELECT * FROM c WHERE stated IS NOT NULL AND stated <> captured
