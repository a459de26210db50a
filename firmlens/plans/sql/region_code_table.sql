-- Postal code to NUTS3 lookup: quotes removed, first listed region per code.
SELECT code, first(nuts3 ORDER BY ord, nuts3) AS nuts3
FROM (SELECT trim(replace(code, '''', ''), E' \t\n\r') AS code, trim(replace(nuts3, '''', ''), E' \t\n\r') AS nuts3, ord
      FROM region_codes)
GROUP BY code
