-- Every source's latest truth file stacked with its source name, nothing removed.
SELECT t.target, t.location, t.truth_date, t.year_week, t.value, t.data_source FROM target_truth t
JOIN (SELECT data_source, target, max(snapshot_date) AS d FROM target_truth GROUP BY 1, 2) x
  ON t.data_source = x.data_source AND t.target = x.target AND t.snapshot_date = x.d
