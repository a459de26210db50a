-- Per job: start and end text, inclusive months, years and margin as the capture stores them.
WITH lp AS (
    SELECT * FROM profiles WHERE scraped_founder_linkedin_url <> 'Scraping Unsuccessful'
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY scraped_date_last_scraped_linkedin DESC, ingested_at DESC) = 1
), cells AS (
    SELECT record_id, scraped_experience AS j FROM lp
    WHERE json_valid(scraped_experience) AND json_type(scraped_experience) = 'OBJECT'
      AND list_bool_and(list_transform(json_keys(scraped_experience),
              lambda f: json_type(json_extract(scraped_experience, '$."' || f || '"')) IN ('OBJECT', 'NULL')))
), keyed AS (
    SELECT record_id, j, unnest(list_distinct(flatten(list_transform(json_keys(j),
              lambda f: coalesce(json_keys(j, '$."' || f || '"'), []::VARCHAR[]))))) AS k
    FROM cells
), jobs AS (
    SELECT record_id, TRY_CAST(k AS INTEGER) AS pos, json_extract_string(j, '$."institution_name"."' || k || '"') AS institution_name,
           json_extract_string(j, '$."institution_linkedin_url"."' || k || '"') AS institution_linkedin_url, json_extract_string(j, '$."from_date"."' || k || '"') AS from_date,
           json_extract_string(j, '$."to_date"."' || k || '"') AS to_date, json_extract_string(j, '$."position_title"."' || k || '"') AS position_title, json_extract_string(j, '$."location"."' || k || '"') AS location,
           json_extract_string(j, '$."timeline_text"."' || k || '"') AS timeline_text, TRY_CAST(json_extract_string(j, '$."duration_years"."' || k || '"') AS DOUBLE) AS duration_years,
           TRY_CAST(json_extract_string(j, '$."duration_margin"."' || k || '"') AS DOUBLE) AS duration_margin, json_extract_string(j, '$."text_description"."' || k || '"') AS text_description
    FROM keyed
), p AS (
    SELECT record_id, pos, split_part(timeline_text, ' - ', 1) AS st,
           CASE WHEN contains(timeline_text, ' - ') THEN substr(timeline_text, strpos(timeline_text, ' - ') + 3) ELSE '' END AS rest
    FROM jobs WHERE NOT coalesce(contains(institution_name, 'Career Break'), false)
), s AS (
    SELECT record_id, pos, st, CASE WHEN rest = '' THEN st ELSE rest END AS et FROM p
), i AS (
    SELECT *, CASE WHEN st = 'Present' THEN 2024 * 12 + 6
         WHEN regexp_full_match(st, '[0-9]{4}') THEN CAST(st AS INTEGER) * 12 + 6
         WHEN regexp_full_match(st, '[A-Za-z]{3} [0-9]{4}') AND coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(st, 1, 3))), 0) > 0
             THEN CAST(substr(st, 5, 4) AS INTEGER) * 12 + list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(st, 1, 3))) END AS si, CASE WHEN et = 'Present' THEN 2024 * 12 + 6
         WHEN regexp_full_match(et, '[0-9]{4}') THEN CAST(et AS INTEGER) * 12 + 6
         WHEN regexp_full_match(et, '[A-Za-z]{3} [0-9]{4}') AND coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(et, 1, 3))), 0) > 0
             THEN CAST(substr(et, 5, 4) AS INTEGER) * 12 + list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(et, 1, 3))) END AS ei,
           CASE WHEN regexp_full_match(st, '[0-9]{4}') THEN 0.5 ELSE 0.0 END AS sm,
           CASE WHEN regexp_full_match(et, '[0-9]{4}') THEN 0.5 ELSE 0.0 END AS em,
           regexp_full_match(st, '[0-9]{4}') OR regexp_full_match(et, '[0-9]{4}') AS bare
    FROM s
), r AS (
    SELECT *, si IS NOT NULL AND ei IS NOT NULL AS ok, (si - 1) // 12 = (ei - 1) // 12 AND bare AS vague FROM i
), m AS (
    -- a bare year inside one year spans six months; in the as_of year (2024) the months up to its end
    SELECT *, CASE WHEN vague AND (ei - 1) // 12 = 2024 THEN (ei - 1) % 12 + 1 WHEN vague THEN 6 ELSE abs(ei - si) + 1 END AS months FROM r
)
SELECT record_id, pos, CASE WHEN ok THEN st END AS start_text, CASE WHEN ok THEN et END AS end_text,
       CAST(CASE WHEN ok THEN months END AS INTEGER) AS months,
       CASE WHEN ok THEN months / 12.0 END AS duration_years,
       CAST(CASE WHEN ok THEN CASE WHEN vague THEN 0.5 ELSE sm + em END END AS DOUBLE) AS duration_margin
FROM m
