-- Linearly interpolated quantiles of each projection cell's samples at the 23 standard levels.
WITH c AS (
    SELECT file_path, round_id, scenario_id, target, location, pop_group, horizon, target_end_date,
           quantile_cont(value, [0.01, 0.025, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.975, 0.99]::DOUBLE[]) AS q
    FROM scenario_output WHERE output_type = 'sample' AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
)
SELECT file_path, round_id, scenario_id, target, location, pop_group, horizon, target_end_date,
       printf('%.3f', unnest([0.01, 0.025, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.975, 0.99]::DOUBLE[])) AS output_type_id, unnest(q) AS value
FROM c
