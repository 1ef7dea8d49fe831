-- Distinct horizon and end date pairs of each file that disagree with the calendar.
WITH p AS (SELECT DISTINCT file_path, origin_date, horizon, target_end_date FROM model_output),
c AS (SELECT DISTINCT origin_date, horizon, target_end_date AS e FROM round_calendar)
SELECT p.file_path, p.origin_date, p.horizon, p.target_end_date, c.e AS expected_end_date
FROM p LEFT JOIN c ON p.origin_date = c.origin_date AND p.horizon = c.horizon
WHERE c.e IS NULL OR p.target_end_date IS NULL OR c.e <> p.target_end_date OR p.horizon IS NULL
