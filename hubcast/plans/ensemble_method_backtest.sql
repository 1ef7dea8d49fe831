-- Median and mean ensembles of all past rounds, scored per target and horizon.
WITH newest AS (
    SELECT file_path, max(submitted_at) AS ts FROM model_output GROUP BY file_path
), cur AS (
    SELECT DISTINCT m.* FROM model_output m JOIN newest n ON m.file_path = n.file_path AND m.submitted_at = n.ts
), elig AS (
    SELECT * FROM cur WHERE model_id IN (
        SELECT team_abbr || '-' || model_abbr FROM model_metadata
        WHERE lower(trim(team_model_designation)) IN ('primary', 'secondary'))
), ok AS (
    SELECT origin_date, model_id, location FROM elig WHERE origin_date IS NOT NULL GROUP BY ALL
    HAVING bool_and(coalesce(value <= 30000 AND NOT isnan(value), false))
), built AS (
    SELECT e.origin_date, e.target, e.horizon, e.target_end_date, e.location, TRY_CAST(trim(e.output_type_id) AS DOUBLE) AS level,
           median(e.value) AS med, avg(e.value) AS mean
    FROM elig e JOIN ok ON e.origin_date = ok.origin_date AND e.model_id = ok.model_id AND e.location IS NOT DISTINCT FROM ok.location
    WHERE e.output_type = 'quantile' GROUP BY ALL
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
), rows AS (
    SELECT 'median' AS model, * EXCLUDE (med, mean), med AS value FROM built
    UNION ALL SELECT 'mean', * EXCLUDE (med, mean), mean FROM built
    UNION ALL SELECT '', origin_date, target, horizon, target_end_date, location, TRY_CAST(trim(output_type_id) AS DOUBLE), value
    FROM cur WHERE model_id = 'hubcore-flatline' AND output_type = 'quantile'
), u AS (
    SELECT model, r.origin_date, r.target, r.horizon, r.target_end_date, r.location,
           2.0 / count(*) * sum(((CASE WHEN truth < value THEN 1.0 ELSE 0.0 END) - level) * (value - truth)) AS wis,
           max(CASE WHEN level = 0.5 THEN abs(truth - value) END) AS ae
    FROM rows r JOIN tr ON r.target = tr.target AND r.location = tr.location AND r.target_end_date = tr.truth_date
    WHERE level IS NOT NULL GROUP BY ALL HAVING NOT bool_or(value IS NULL OR isnan(value))
), s AS (
    SELECT e.*, b.wis AS b FROM u e LEFT JOIN u b ON b.model = '' AND e.origin_date IS NOT DISTINCT FROM b.origin_date AND e.target = b.target
      AND e.horizon IS NOT DISTINCT FROM b.horizon AND e.target_end_date = b.target_end_date AND e.location = b.location
    WHERE e.model <> ''
)
SELECT model AS method, target, horizon, count(DISTINCT origin_date) AS n_rounds, count(*) AS n_units, avg(wis) AS mean_wis, avg(ae) AS mean_ae,
       CASE WHEN avg(b) > 0 AND avg(wis) FILTER (b IS NOT NULL) > 0 THEN log2(avg(b) / avg(wis) FILTER (b IS NOT NULL)) END AS relative_wis
FROM s GROUP BY model, target, horizon
