-- The newest truth times the growth that earlier reports showed from the same delay on.
WITH v AS (
    SELECT data_source, target, location, truth_date, snapshot_date, max(value) AS value,
           CAST(floor((snapshot_date - truth_date) / 7.0) AS INTEGER) AS delay
    FROM target_truth WHERE isfinite(value) GROUP BY ALL
), growth AS (
    SELECT a.data_source, a.target, a.delay, CASE WHEN sum(a.value) > 0 AND sum(b.value) > 0 THEN sum(b.value) / sum(a.value) ELSE 1 END AS growth
    FROM v a JOIN v b ON a.data_source = b.data_source AND a.target = b.target AND a.location = b.location
      AND a.truth_date = b.truth_date AND b.delay = a.delay + 1
    GROUP BY ALL
), newest AS (
    SELECT data_source, target, max(snapshot_date) AS snapshot_date FROM target_truth GROUP BY ALL
), delays AS (
    SELECT data_source, target, delay, coalesce((
        SELECT product(growth) FROM growth g WHERE g.data_source = d.data_source AND g.target = d.target AND g.delay >= d.delay), 1) AS factor
    FROM (SELECT DISTINCT data_source, target, delay FROM v) d
)
SELECT data_source, target, location, truth_date, snapshot_date, delay, value AS reported, factor, value * factor AS nowcast
FROM v JOIN newest USING (data_source, target, snapshot_date) JOIN delays USING (data_source, target, delay)
