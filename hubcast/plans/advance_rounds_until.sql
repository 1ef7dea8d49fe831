-- The calendar rolled forward week by week while the next origin is on or before 2025-07-30.
WITH c AS (
    SELECT *, lower(trim(is_latest)) = 'true' AS cur FROM round_calendar
), k AS (
    SELECT CAST(greatest(floor((DATE '2025-07-30' - max(origin_date)) / 7), 0) AS INTEGER) AS n FROM c WHERE cur
), added AS (
    SELECT c.origin_date, c.horizon, c.submission_round, c.target_end_date, k.n,
           unnest(generate_series(1, k.n)) AS s
    FROM c, k WHERE c.cur
)
SELECT origin_date, horizon, submission_round, CASE WHEN cur AND n = 0 THEN 'True' ELSE 'False' END AS is_latest,
       target_end_date
FROM c, k
UNION ALL
SELECT origin_date + CAST(7 * s AS INTEGER), horizon, CAST(submission_round + s AS INTEGER), CASE WHEN s = n THEN 'True' ELSE 'False' END,
       target_end_date + CAST(7 * s AS INTEGER)
FROM added
