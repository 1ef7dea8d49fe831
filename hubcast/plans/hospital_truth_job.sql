-- COVID-19 hospital admissions truth per hub location and ISO week, no rescaling.
WITH r AS (
    SELECT h.iso2_code AS location, CASE WHEN regexp_matches(s.yearweek, '^\d{4}-W\d{2}$') AND CAST(substr(s.yearweek, 7, 2) AS INT) <= 53 THEN make_date(CAST(substr(s.yearweek, 1, 4) AS INT), 1, 4) - (CAST(isodow(make_date(CAST(substr(s.yearweek, 1, 4) AS INT), 1, 4)) AS INTEGER) - 1) + 7 * (CAST(substr(s.yearweek, 7, 2) AS INT) - 1) + 6 END AS truth_date, s.yearweek AS year_week, s.value
    FROM surv_rates s JOIN hub_locations h ON trim(s.countryname) = h.location_name
    WHERE s.pathogen = 'SARS-CoV-2' AND s.indicator = 'hospitaladmissions' AND s.age = 'total'
      AND h.iso2_code IS NOT NULL AND h.iso2_code <> '' AND s.value IS NOT NULL AND NOT isnan(s.value)
)
SELECT 'hospital admissions' AS target, location, truth_date, max(year_week) AS year_week, max(value) AS value,
       DATE '2025-06-06' - CAST((CAST(isodow(DATE '2025-06-06') AS INTEGER) + 2) % 7 AS INTEGER) AS snapshot_date
FROM r WHERE truth_date IS NOT NULL GROUP BY location, truth_date
