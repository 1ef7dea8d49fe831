-- Per file: rows failing domain or value checks, duplicate keys and crossing units.
WITH newest AS (
    SELECT file_path, max(submitted_at) AS ts FROM model_output GROUP BY file_path
), cur AS (
    SELECT DISTINCT m.* FROM model_output m JOIN newest n ON m.file_path = n.file_path AND m.submitted_at = n.ts
), r AS (
    SELECT c.*, TRY_CAST(trim(c.output_type_id) AS DOUBLE) AS level, h.iso2_code AS code
    FROM cur c LEFT JOIN (SELECT DISTINCT iso2_code FROM hub_locations) h ON c.location = h.iso2_code
), f AS (
    SELECT *,
           NOT coalesce(target IN ('ILI incidence', 'ARI incidence', 'hospital admissions') AND code IS NOT NULL
               AND output_type IN ('quantile', 'median')
               AND CASE WHEN output_type = 'quantile'
                        THEN coalesce(level IN (0.01, 0.025, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5,
                                                0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.975, 0.99), false)
                        ELSE output_type_id IS NULL OR trim(output_type_id) = '' END, false) AS bad_domain,
           value IS NULL OR isnan(value) OR value < 0 AS bad_value
    FROM r
), q AS (
    SELECT * FROM f WHERE output_type = 'quantile' AND level IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), x AS (
    SELECT DISTINCT a.file_path, a.origin_date, a.target, a.horizon, a.target_end_date, a.location
    FROM q a JOIN q b ON a.file_path = b.file_path AND a.origin_date IS NOT DISTINCT FROM b.origin_date
        AND a.target IS NOT DISTINCT FROM b.target AND a.horizon IS NOT DISTINCT FROM b.horizon
        AND a.target_end_date IS NOT DISTINCT FROM b.target_end_date AND a.location IS NOT DISTINCT FROM b.location
        AND a.level < b.level AND b.value < a.value
)
SELECT file_path, 'domain' AS "check", count(*) AS n_rows FROM f WHERE bad_domain GROUP BY file_path
UNION ALL SELECT file_path, 'missing_value', count(*) FROM f WHERE bad_value GROUP BY file_path
UNION ALL SELECT file_path, 'duplicate_key', CAST(sum(n - 1) AS BIGINT) FROM (
    SELECT file_path, origin_date, target, horizon, location, output_type, level, count(*) AS n FROM f GROUP BY ALL
) WHERE n > 1 GROUP BY file_path
UNION ALL SELECT file_path, 'crossing', count(*) FROM x GROUP BY file_path
