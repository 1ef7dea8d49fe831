-- ILI rate times influenza positivity of the sentinel or non-sentinel network, per age band.
WITH pos AS (
    SELECT network, countryname, yearweek, tests, detections,
           CASE WHEN tests IS NULL OR detections IS NULL OR isnan(tests) OR isnan(detections) OR tests = 0 THEN NULL
                ELSE detections / tests END AS positivity
    FROM (
        SELECT network, trim(countryname) AS countryname, yearweek,
               arg_min_null(value, line_no) FILTER (WHERE indicator = 'tests') AS tests,
               arg_min_null(value, line_no) FILTER (WHERE indicator = 'detections') AS detections
        FROM virology_reports
        WHERE pathogen = 'Influenza' AND pathogensubtype = 'total' AND indicator IN ('tests', 'detections')
        GROUP BY network, trim(countryname), yearweek)
),
s AS (SELECT trim(countryname) AS name, yearweek, positivity AS p_s FROM pos WHERE network = 'sentinel'),
n AS (SELECT trim(countryname) AS name, yearweek, positivity AS p_n FROM pos WHERE network = 'non-sentinel'),
b AS (SELECT s.name, s.yearweek, p_s, p_n FROM s JOIN n ON s.name = n.name AND s.yearweek = n.yearweek),
r AS (SELECT *, trim(countryname) AS location_name FROM surv_rates WHERE indicator = 'ILIconsultationrate')
SELECT r.location_name, h.iso2_code, r.yearweek, CASE WHEN regexp_matches(r.yearweek, '^\d{4}-W\d{2}$') AND CAST(substr(r.yearweek, 7, 2) AS INT) <= 53 THEN make_date(CAST(substr(r.yearweek, 1, 4) AS INT), 1, 4) - (CAST(isodow(make_date(CAST(substr(r.yearweek, 1, 4) AS INT), 1, 4)) AS INTEGER) - 1) + 7 * (CAST(substr(r.yearweek, 7, 2) AS INT) - 1) + 6 END AS week_end_date, r.age,
       r.value * CASE WHEN r.location_name IN ('Malta', 'Iceland', 'Croatia', 'Romania', 'Latvia', 'Finland')
                      THEN b.p_n ELSE b.p_s END AS value,
       CASE WHEN r.location_name IN ('Malta', 'Iceland', 'Croatia', 'Romania', 'Latvia', 'Finland')
            THEN 'non-sentinel' ELSE 'sentinel' END AS source
FROM r LEFT JOIN b ON r.location_name = b.name AND r.yearweek = b.yearweek
LEFT JOIN hub_locations h ON r.location_name = h.location_name
