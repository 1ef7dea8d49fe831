-- Distinct model abbreviations per contest after the relative-skill drops.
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
), u AS (
    SELECT model_id, origin_date, target, horizon, target_end_date, location,
           bool_or(value IS NULL OR isnan(value)) AS missing,
           list_sort(list(CAST(round(level * 1000000) AS BIGINT)))
             = list_sort(list(1000000 - CAST(round(level * 1000000) AS BIGINT))) AS is_sym,
           2.0 / count(*) AS k,
           sum(((CASE WHEN truth < value THEN 1.0 ELSE 0.0 END) - level) * (value - truth)) AS s_is,
           sum(CASE WHEN level < 0.5 THEN -level * value WHEN level > 0.5 THEN (1 - level) * value ELSE 0 END) AS s_disp,
           sum(CASE WHEN level > 0.5 THEN greatest(truth - value, 0)
                    WHEN level = 0.5 THEN greatest(truth - value, 0) / 2 ELSE 0 END) AS s_under,
           sum(CASE WHEN level < 0.5 THEN greatest(value - truth, 0)
                    WHEN level = 0.5 THEN greatest(value - truth, 0) / 2 ELSE 0 END) AS s_over,
           max(CASE WHEN level = 0.5 THEN abs(truth - value) END) AS ae
    FROM j GROUP BY ALL
), scores AS (
    SELECT model_id, origin_date, target, horizon, target_end_date, location,
           CASE WHEN NOT missing THEN k * s_is END AS interval_score,
           CASE WHEN NOT missing AND is_sym THEN k * s_disp END AS dispersion,
           CASE WHEN NOT missing AND is_sym THEN k * s_under END AS underprediction,
           CASE WHEN NOT missing AND is_sym THEN k * s_over END AS overprediction,
           CASE WHEN NOT missing THEN ae END AS ae_median
    FROM u
), long AS (
    SELECT origin_date, target, horizon, target_end_date, location,
           split_part(model_id, '-', 1) AS team_id, split_part(model_id, '-', 2) AS model_id,
           'WIS' AS metric, round(interval_score, 9) AS value_absolute FROM scores
    UNION ALL
    SELECT origin_date, target, horizon, target_end_date, location,
           split_part(model_id, '-', 1), split_part(model_id, '-', 2), 'AE', round(ae_median, 9) FROM scores
), rel AS (
    SELECT l.*,
           max(CASE WHEN team_id = 'hubcore' AND model_id = 'flatline' THEN value_absolute END)
             OVER (PARTITION BY origin_date, target, horizon, target_end_date, location, metric) AS b
    FROM long l
), skill AS (
    SELECT * EXCLUDE (b, value_relative) , value_relative FROM (
      SELECT *, CASE WHEN b > 0 AND value_absolute > 0 THEN log2(b / value_absolute)
                     WHEN b > 0 AND value_absolute = 0 THEN 10.0
                     WHEN b = 0 AND value_absolute > 0 THEN -10.0 END AS value_relative
      FROM rel) WHERE value_relative IS NOT NULL
)
SELECT origin_date, target, horizon, target_end_date, location, metric, CAST(count(DISTINCT model_id) AS INTEGER) AS n_models FROM skill GROUP BY origin_date, target, horizon, target_end_date, location, metric
