-- Current rows as written to and read back from the hub folder layout; an empty level reads back as NULL.
WITH newest AS (
    SELECT file_path, max(submitted_at) AS ts FROM model_output GROUP BY file_path
), cur AS (
    SELECT DISTINCT m.* FROM model_output m JOIN newest n ON m.file_path = n.file_path AND m.submitted_at = n.ts
)
SELECT model_id, origin_date, target, horizon, target_end_date, location, output_type,
       nullif(output_type_id, '') AS output_type_id, value
FROM cur
