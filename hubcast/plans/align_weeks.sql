-- Each distinct feed week with its ISO and Monday-based week-ending Sundays.
WITH w AS (
    SELECT DISTINCT year_week FROM (
        SELECT yearweek AS year_week FROM surv_rates UNION ALL SELECT yearweek FROM virology_reports
        UNION ALL SELECT year_week FROM target_truth)
), p AS (
    SELECT year_week,
           CASE WHEN regexp_matches(year_week, '^\d{4}-W\d{2}$') THEN CAST(substr(year_week, 1, 4) AS INT) END AS y,
           CASE WHEN regexp_matches(year_week, '^\d{4}-W\d{2}$') THEN CAST(substr(year_week, 7, 2) AS INT) END AS wk
    FROM w
)
SELECT year_week, CASE WHEN regexp_matches(year_week, '^\d{4}-W\d{2}$') AND CAST(substr(year_week, 7, 2) AS INT) <= 53 THEN make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4) - (CAST(isodow(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)) AS INTEGER) - 1) + 7 * (CAST(substr(year_week, 7, 2) AS INT) - 1) + 6 END AS iso_sunday,
       CASE WHEN wk <= 53 THEN make_date(y, 1, 1) + ((8 - CAST(isodow(make_date(y, 1, 1)) AS INTEGER)) % 7) + 7 * (wk - 1) + 6 END AS monday_sunday
FROM p
