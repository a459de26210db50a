-- Source list per current firm with the tag appended when absent.
WITH firms AS (
    SELECT * FROM startups
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
)
SELECT record_id,
       CASE WHEN list_contains(coalesce(data_source, []::VARCHAR[]), 'linkedin') THEN coalesce(data_source, []::VARCHAR[])
            ELSE list_append(coalesce(data_source, []::VARCHAR[]), 'linkedin') END AS data_source
FROM firms
