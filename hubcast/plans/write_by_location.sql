-- Rows per export chunk: administered doses apart, every other row with its location.
SELECT CASE WHEN target = 'administered_doses' THEN 'administered_doses' ELSE location END AS chunk, count(*) AS n_rows
FROM scenario_output GROUP BY 1
