-- Firm name match keys: without legal-form tokens, and without bracketed spans.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
)
SELECT record_id,
       CASE WHEN startup_name IS NOT NULL THEN array_to_string(list_filter(string_split_regex(startup_name, '\s+'),
            lambda w: w <> '' AND lower(w) NOT IN ('gmbh', 'ug', '(haftungsbeschränkt)', 'gbr', 'ag', 'kg')), ' ') END
           AS name_no_legal,
       regexp_replace(regexp_replace(regexp_replace(startup_name, '\([^)]*\)|\[[^\]]*\]', '', 'g'), ' +', ' ', 'g'),
                      '^\s+|\s+$', '', 'g') AS name_no_brackets
FROM firms
