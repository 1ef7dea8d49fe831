-- Per truth key: first and last snapshot and value, snapshot count and value changes.
WITH s AS (
    SELECT data_source, target, location, truth_date, snapshot_date,
           max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value
    FROM target_truth GROUP BY ALL
), c AS (
    SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn FROM s
    WINDOW w AS (PARTITION BY data_source, target, location, truth_date ORDER BY snapshot_date)
)
SELECT data_source, target, location, truth_date, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       arg_min_null(value, snapshot_date) AS first_value, arg_max_null(value, snapshot_date) AS last_value,
       CAST(count(*) AS INTEGER) AS n_snapshots,
       CAST(count(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM value) AS INTEGER) AS n_changes
FROM c GROUP BY ALL
