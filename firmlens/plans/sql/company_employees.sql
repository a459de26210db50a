-- Employee cards of each company profile as rows.
WITH pages AS (
    SELECT * FROM company_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, len(employees) DESC, name DESC NULLS LAST) = 1
), cards AS (
    SELECT url, unnest(employees) AS card FROM pages
)
SELECT url, card.pos AS pos, string_split(card.text, E'\n')[1] AS name, string_split(card.text, E'\n')[4] AS designation,
       card.link AS link
FROM cards
