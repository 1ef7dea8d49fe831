-- Quantiles, minimum and maximum of the samples of all models per projection cell.
WITH s AS (
    SELECT DISTINCT * FROM scenario_output WHERE output_type = 'sample' AND value IS NOT NULL AND NOT isnan(value)
), levels AS (
    SELECT printf('%.3f', m / 1000) AS id, m / 1000 AS p FROM (SELECT unnest(range(10, 991, 10)) AS m UNION ALL SELECT unnest([25, 975]))
    UNION ALL SELECT unnest(['min', 'max']), unnest([0.0, 1.0])
), pools AS (
    SELECT round_id, scenario_id, target, location, pop_group, horizon, target_end_date, list_sort(list(value)) AS v,
           CAST(count(DISTINCT split_part(file_path, '/', 2)) AS INTEGER) AS n_models, count(*) AS n_samples
    FROM s GROUP BY ALL
), placed AS (
    SELECT *, (n_samples - 1) * p AS place FROM pools, levels
)
SELECT round_id, scenario_id, target, location, pop_group, horizon, target_end_date, id AS output_type_id,
       v[CAST(floor(place + 1e-9) AS BIGINT) + 1] + (place - floor(place + 1e-9)) * (v[least(CAST(floor(place + 1e-9) AS BIGINT) + 2, n_samples)] - v[CAST(floor(place + 1e-9) AS BIGINT) + 1]) AS value,
       n_models, n_samples
FROM placed
