-- Share of units whose central 50% and 95% intervals contain the truth, per model, target and horizon.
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
), b AS (
    SELECT model_id, origin_date, target, horizon, target_end_date, location, max(truth) AS truth,
           max(CASE WHEN round(level, 6) = 0.25 AND NOT isnan(value) THEN value END) AS lo50, max(CASE WHEN round(level, 6) = 0.75 AND NOT isnan(value) THEN value END) AS hi50,
           max(CASE WHEN round(level, 6) = 0.025 AND NOT isnan(value) THEN value END) AS lo95, max(CASE WHEN round(level, 6) = 0.975 AND NOT isnan(value) THEN value END) AS hi95
    FROM j GROUP BY ALL
), w AS (
    SELECT model_id, target, horizon, 50 AS width, lo50 AS lo, hi50 AS hi, truth FROM b
    UNION ALL SELECT model_id, target, horizon, 95, lo95, hi95, truth FROM b
)
SELECT model_id, target, horizon, width, count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) AS n_units,
       (count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= truth AND truth <= hi))
         / (count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL)) AS coverage
FROM w GROUP BY ALL HAVING count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) > 0
