-- Description per fetched page from its first meta description tag, common named entities decoded.
WITH latest AS (
    SELECT * FROM web_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status_code, length(html) DESC NULLS LAST) = 1
), tags AS (
    SELECT url, status_code, html,
           list_filter(regexp_extract_all(html, '(?is)<meta\b[^>]*>'),
                       lambda t: regexp_matches(t, '(?is)(?:^|[^\w-])name\s*=\s*(?:"description"|''description'')'))[1]
               AS tag
    FROM latest
), content AS (
    SELECT url, status_code, html,
           CASE WHEN regexp_matches(tag, '(?is)(?:^|[^\w-])content\s*=\s*"([^"]*)"')
                    THEN regexp_extract(tag, '(?is)(?:^|[^\w-])content\s*=\s*"([^"]*)"', 1)
                WHEN regexp_matches(tag, '(?is)(?:^|[^\w-])content\s*=\s*''([^'']*)''')
                    THEN regexp_extract(tag, '(?is)(?:^|[^\w-])content\s*=\s*''([^'']*)''', 1) END AS c
    FROM tags
)
SELECT url,
       CASE WHEN status_code = 200 AND html IS NOT NULL THEN
           replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(c,
               '&uuml;', 'ü'), '&ouml;', 'ö'), '&auml;', 'ä'), '&Uuml;', 'Ü'), '&Ouml;', 'Ö'), '&Auml;', 'Ä'),
               '&szlig;', 'ß'), '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
       END AS description
FROM content
