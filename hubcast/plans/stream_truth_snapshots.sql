-- Current truth after all snapshots have streamed in.
WITH s AS (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM target_truth),
r AS (
    SELECT *, row_number() OVER (PARTITION BY data_source, target, location, truth_date
                                 ORDER BY snapshot_date DESC, v DESC NULLS LAST) AS rn
    FROM s
)
SELECT data_source, target, location, truth_date, year_week, v AS value, snapshot_date AS as_of_snapshot FROM r WHERE rn = 1
