-- Profile columns of verified firms shaped for the firm table.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), pages AS (
    SELECT * FROM company_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, len(employees) DESC, name DESC NULLS LAST) = 1
), j AS (
    SELECT f.record_id, f.data_source, p.labels, p.employees, CASE WHEN len("values") > len(labels) AND list_position(labels, 'Company size') IS NOT NULL
                THEN "values"[1:list_position(labels, 'Company size')]
                     || "values"[list_position(labels, 'Company size') + 2:]
                ELSE "values" END AS vals
    FROM firms f JOIN pages p ON f.startup_linkedin_url = p.url
    WHERE f.validation_linkedin IN ('Passed', 'Corrected')
), y AS (
    SELECT *, TRY_CAST(regexp_replace(vals[list_position(labels, 'Founded')], '^\s+|\s+$', '', 'g') AS DOUBLE) AS fy,
           to_json(list_transform(list_sort(employees, 'ASC'), lambda c: {'name': string_split(c.text, E'\n')[1],
                   'designation': string_split(c.text, E'\n')[4], 'linkedin_url': c.link}))::VARCHAR AS emp
    FROM j
)
SELECT record_id,
       CASE WHEN fy IS NOT NULL AND fy = floor(fy) THEN CAST(CAST(fy AS BIGINT) AS VARCHAR) END AS founding_year_linkedin,
       CASE WHEN length(emp) > 100000 THEN substr(emp, 1, 99000) || '...' ELSE emp END AS employee_list_linkedin,
       list_append(coalesce(data_source, []::VARCHAR[]), 'linkedin') AS data_source
FROM y
