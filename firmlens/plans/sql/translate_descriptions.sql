-- English description per current firm from the stored translations.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), t AS (
    SELECT * FROM translations
    QUALIFY row_number() OVER (PARTITION BY source_text ORDER BY translated_at DESC, text_en DESC NULLS LAST) = 1
)
SELECT record_id,
       CASE WHEN startup_description IS NULL THEN NULL ELSE coalesce(t.text_en, 'Translation Failed') END
           AS description_en
FROM firms LEFT JOIN t ON firms.startup_description = t.source_text
