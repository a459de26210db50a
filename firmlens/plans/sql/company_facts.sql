-- Named facts, first paragraph and address per company profile.
WITH pages AS (
    SELECT * FROM company_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, len(employees) DESC, name DESC NULLS LAST) = 1
), a AS (
    SELECT *, CASE WHEN len("values") > len(labels) AND list_position(labels, 'Company size') IS NOT NULL
                THEN "values"[1:list_position(labels, 'Company size')]
                     || "values"[list_position(labels, 'Company size') + 2:]
                ELSE "values" END AS vals FROM pages
)
SELECT url,
       vals[list_position(labels, 'Website')] AS website, vals[list_position(labels, 'Industry')] AS industry,
       vals[list_position(labels, 'Company size')] AS company_size,
       vals[list_position(labels, 'Headquarters')] AS headquarters, vals[list_position(labels, 'Type')] AS company_type,
       vals[list_position(labels, 'Founded')] AS founded, vals[list_position(labels, 'Specialties')] AS specialties,
       CASE WHEN len(paragraphs) > 0 THEN regexp_replace(paragraphs[1], '^\s+|\s+$', '', 'g') END AS about,
       coalesce(address, 'Address not found') AS address
FROM a
