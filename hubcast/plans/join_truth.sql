-- Current quantile rows paired with the evaluation truth of their target, location and end date.
WITH newest AS (
    SELECT file_path, max(submitted_at) AS ts FROM model_output GROUP BY file_path
), cur AS (
    SELECT DISTINCT m.* FROM model_output m JOIN newest n ON m.file_path = n.file_path AND m.submitted_at = n.ts
), fc AS (
    SELECT model_id, origin_date, target, horizon, target_end_date, location,
           TRY_CAST(trim(output_type_id) AS DOUBLE) AS level, value
    FROM cur
    WHERE output_type = 'quantile' AND TRY_CAST(trim(output_type_id) AS DOUBLE) IS NOT NULL
), src AS (
    SELECT * FROM target_truth
    WHERE (target IN ('ILI incidence', 'ARI incidence') AND data_source = 'sentinel_feed')
       OR (target = 'hospital admissions' AND data_source = 'severity_feed')
), snap AS (
    SELECT s.* FROM src s
    JOIN (SELECT data_source, target, max(snapshot_date) AS d FROM src GROUP BY 1, 2) x
      ON s.data_source = x.data_source AND s.target = x.target AND s.snapshot_date = x.d
), tr AS (
    SELECT target, location, truth_date, max(year_week) AS year_week, max(value) AS truth
    FROM snap WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
), j AS (
    SELECT fc.*, tr.truth FROM fc
    JOIN tr ON fc.target = tr.target AND fc.location = tr.location AND fc.target_end_date = tr.truth_date
)
SELECT model_id, origin_date, target, horizon, target_end_date, location, level, value, truth FROM j
