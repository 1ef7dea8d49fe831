-- Differences of consecutive truth rows per series and their negatives.
WITH src AS (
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
), a AS (
    SELECT min(target_end_date) - 7 AS anchor FROM round_calendar
    WHERE lower(trim(is_latest)) = 'true' AND horizon BETWEEN 1 AND 4
), r AS (
    SELECT tr.target, tr.location, tr.truth_date, tr.truth AS value, a.anchor FROM tr, a
    WHERE tr.year_week >= '2023-W42' AND tr.truth_date <= a.anchor
), d AS (
    SELECT target, location, truth_date,
           value - lag(value) OVER (PARTITION BY target, location ORDER BY truth_date) AS diff
    FROM r
)
SELECT target, location, truth_date, 1 AS sign, diff FROM d WHERE diff IS NOT NULL
UNION ALL
SELECT target, location, truth_date, -1, -diff FROM d WHERE diff IS NOT NULL
