-- Every pair of models compared on the units that both forecast; geometric mean of the ratios per model.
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
), s AS (
    SELECT * FROM u WHERE wis IS NOT NULL AND isfinite(wis)
), pairs AS (
    SELECT a.target, a.model_id, b.model_id AS other, sum(a.wis) AS ours, sum(b.wis) AS theirs
    FROM s a JOIN s b ON a.origin_date IS NOT DISTINCT FROM b.origin_date AND a.target = b.target
      AND a.horizon IS NOT DISTINCT FROM b.horizon AND a.target_end_date = b.target_end_date AND a.location = b.location
    WHERE a.model_id <> b.model_id GROUP BY ALL
), counted AS (
    SELECT target, model_id, count(*) AS n_units FROM s GROUP BY ALL
), logs AS (
    SELECT target, model_id, count(*) AS n, sum(ln(ours / theirs)) AS total FROM pairs WHERE ours <> 0 AND theirs <> 0 GROUP BY ALL
), thetas AS (
    SELECT target, model_id, n_units, CAST(coalesce(n, 0) AS INTEGER) AS n_opponents, exp(coalesce(total, 0) / (1 + coalesce(n, 0))) AS theta
    FROM counted LEFT JOIN logs USING (target, model_id)
)
SELECT t.target, t.model_id, t.n_units, t.n_opponents, t.theta, t.theta / b.theta AS relative_theta
FROM thetas t LEFT JOIN thetas b ON b.target = t.target AND b.model_id = 'hubcore-flatline'
