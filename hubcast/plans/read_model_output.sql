-- Submission rows with team, model and round read from the path and a typed level.
WITH p AS (
    SELECT *, NULLIF(regexp_extract(file_path, '^model-output/([^/]+)/', 1), '') AS folder,
           substr(regexp_extract(file_path, '[^/]*$'), 1, 10) AS head
    FROM model_output
), q AS (
    SELECT *, CASE WHEN regexp_matches(head, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(head AS DATE) END AS file_round FROM p
)
SELECT CASE WHEN strpos(folder, '-') > 0 THEN split_part(folder, '-', 1) END AS team,
       CASE WHEN strpos(folder, '-') > 0 THEN substr(folder, strpos(folder, '-') + 1) END AS model,
       file_round, origin_date, target, horizon, target_end_date, location, output_type,
       TRY_CAST(trim(output_type_id) AS DECIMAL(9, 6)) AS level, value,
       coalesce(folder = model_id AND file_round = origin_date, false) AS path_matches
FROM q
