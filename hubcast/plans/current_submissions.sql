-- Rows of each file's newest upload, each distinct row once.
WITH newest AS (
    SELECT file_path, max(submitted_at) AS ts FROM model_output GROUP BY file_path
), cur AS (
    SELECT DISTINCT m.* FROM model_output m JOIN newest n ON m.file_path = n.file_path AND m.submitted_at = n.ts
)
SELECT model_id, file_path, origin_date, target, horizon, target_end_date, location, output_type, output_type_id, value, submitted_at FROM cur
