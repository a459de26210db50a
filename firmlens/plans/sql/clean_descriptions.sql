-- Strictly cleaned description per current firm.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
), c AS (
    SELECT record_id,
           regexp_replace(regexp_replace(startup_description, '\s+', ' ', 'g'), '[^a-zA-Z\s.,]', '', 'g') AS d
    FROM firms
)
SELECT record_id, CASE WHEN d IN (' ', 'None', 'nan', '[]') THEN '' ELSE d END AS description_clean FROM c
