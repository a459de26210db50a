-- Distinct firm descriptions without a stored English translation.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), t AS (
    SELECT * FROM translations
    QUALIFY row_number() OVER (PARTITION BY source_text ORDER BY translated_at DESC, text_en DESC NULLS LAST) = 1
)
SELECT DISTINCT firms.startup_description AS text
FROM firms LEFT JOIN t ON firms.startup_description = t.source_text
WHERE firms.startup_description IS NOT NULL AND t.text_en IS NULL
