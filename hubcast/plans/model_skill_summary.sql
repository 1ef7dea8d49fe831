-- The leaderboard summarised per model, target and metric: rows, mean scores, share of first ranks.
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
    SELECT target, location, truth_date, max(value) AS truth
    FROM snap WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
), j AS (
    SELECT fc.*, tr.truth FROM fc
    JOIN tr ON fc.target = tr.target AND fc.location = tr.location AND fc.target_end_date = tr.truth_date
), u AS (
    SELECT model_id, origin_date, target, horizon, target_end_date, location,
           CASE WHEN bool_or(value IS NULL OR isnan(value)) THEN NULL
                ELSE 2.0 / count(*) * sum(((CASE WHEN truth < value THEN 1.0 ELSE 0.0 END) - level) * (value - truth))
           END AS wis,
           CASE WHEN bool_or(value IS NULL OR isnan(value)) THEN NULL
                ELSE max(CASE WHEN level = 0.5 THEN abs(truth - value) END)
           END AS ae
    FROM j GROUP BY ALL
), long AS (
    SELECT origin_date, target, horizon, target_end_date, location,
           split_part(model_id, '-', 1) AS team_id, split_part(model_id, '-', 2) AS model_id,
           'WIS' AS metric, round(wis, 9) AS value_absolute FROM u
    UNION ALL
    SELECT origin_date, target, horizon, target_end_date, location,
           split_part(model_id, '-', 1), split_part(model_id, '-', 2), 'AE', round(ae, 9) FROM u
), rel AS (
    SELECT l.*,
           max(CASE WHEN team_id = 'hubcore' AND model_id = 'flatline' THEN value_absolute END)
             OVER (PARTITION BY origin_date, target, horizon, target_end_date, location, metric) AS b
    FROM long l
), rs AS (
    SELECT * EXCLUDE (b),
           CASE WHEN b > 0 AND value_absolute > 0 THEN log2(b / value_absolute)
                WHEN b > 0 AND value_absolute = 0 THEN 10.0
                WHEN b = 0 AND value_absolute > 0 THEN -10.0 END AS value_relative
    FROM rel
), kept AS (
    SELECT * FROM rs WHERE value_relative IS NOT NULL
), board AS (
    SELECT origin_date, target, horizon, target_end_date, location, team_id, model_id, metric,
           value_absolute, value_relative,
           CAST(count(DISTINCT model_id) OVER c AS INTEGER) AS n_models,
           CAST(rank() OVER (PARTITION BY origin_date, target, horizon, target_end_date, location, metric
                             ORDER BY value_absolute) AS INTEGER) AS rank,
           CASE WHEN count(*) OVER c = 1 THEN 0.0
                WHEN max(value_absolute) OVER c = min(value_absolute) OVER c THEN 1.0
                ELSE (max(value_absolute) OVER c - value_absolute)
                     / (max(value_absolute) OVER c - min(value_absolute) OVER c) END AS rank_score
    FROM kept
    WINDOW c AS (PARTITION BY origin_date, target, horizon, target_end_date, location, metric)
)
SELECT team_id, model_id, target, metric, count(*) AS n, avg(value_absolute) AS mean_absolute,
       avg(value_relative) AS mean_relative, avg(rank_score) AS mean_rank_score,
       count(*) FILTER (WHERE rank = 1) / count(*) AS share_first
FROM board GROUP BY team_id, model_id, target, metric
