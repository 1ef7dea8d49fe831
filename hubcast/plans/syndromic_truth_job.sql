-- ILI and ARI incidence truth per hub location and ISO week, under the last Friday's snapshot.
WITH r AS (
    SELECT CASE s.indicator WHEN 'ILIconsultationrate' THEN 'ILI incidence' ELSE 'ARI incidence' END AS target,
           h.iso2_code AS location, CASE WHEN regexp_matches(s.yearweek, '^\d{4}-W\d{2}$') AND CAST(substr(s.yearweek, 7, 2) AS INT) <= 53 THEN make_date(CAST(substr(s.yearweek, 1, 4) AS INT), 1, 4) - (CAST(isodow(make_date(CAST(substr(s.yearweek, 1, 4) AS INT), 1, 4)) AS INTEGER) - 1) + 7 * (CAST(substr(s.yearweek, 7, 2) AS INT) - 1) + 6 END AS truth_date, s.yearweek AS year_week,
           CASE WHEN trim(s.countryname) IN ('Malta', 'Luxembourg', 'Cyprus') THEN s.value * 1000 ELSE s.value END AS value
    FROM surv_rates s JOIN hub_locations h ON trim(s.countryname) = h.location_name
    WHERE s.survtype = 'primary care syndromic' AND s.age = 'total'
      AND s.indicator IN ('ILIconsultationrate', 'ARIconsultationrate')
      AND s.value IS NOT NULL AND NOT isnan(s.value)
)
SELECT target, location, truth_date, max(year_week) AS year_week, max(value) AS value, DATE '2025-06-06' - CAST((CAST(isodow(DATE '2025-06-06') AS INTEGER) + 2) % 7 AS INTEGER) AS snapshot_date
FROM r WHERE truth_date IS NOT NULL GROUP BY target, location, truth_date
