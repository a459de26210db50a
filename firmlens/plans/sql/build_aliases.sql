-- Names each founder's startup may appear under in work histories.
WITH f AS (
    SELECT founder_record_id,
           coalesce(startup_name_from_founder_startups, []::VARCHAR[]) AS names,
           coalesce(string_split(alternative_startup_names, ','), []::VARCHAR[]) AS alts,
           list_transform(coalesce(startup_linkedin_url_from_founder_startups, []::VARCHAR[]),
                          lambda u: regexp_extract(u, '/company/([^/?#]*)', 1)) AS slugs,
           list_transform(coalesce(startup_website_from_founder_startups, []::VARCHAR[]),
                          lambda u: regexp_extract(regexp_replace(regexp_replace(u, '^\s+|\s+$', '', 'g'),
                                                                  '^(?i)https?://', ''), '^(?:www\.)?([^/]*)', 1))
               AS domains
    FROM founders
), a AS (
    SELECT founder_record_id,
           list_concat(names, alts, slugs, domains,
                       list_transform(list_concat(names, alts),
                                      lambda s: regexp_replace(s, '\([^)]*\)|\[[^\]]*\]', '', 'g'))) AS every
    FROM f
)
SELECT founder_record_id,
       list_sort(list_distinct(list_filter(list_transform(every, lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')),
                                           lambda s: s IS NOT NULL AND s <> ''))) AS aliases
FROM a
