-- Detections over tests per network, country and week, each from its first line.
WITH pos AS (
    SELECT network, countryname, yearweek, tests, detections,
           CASE WHEN tests IS NULL OR detections IS NULL OR isnan(tests) OR isnan(detections) OR tests = 0 THEN NULL
                ELSE detections / tests END AS positivity
    FROM (
        SELECT network, countryname, yearweek,
               arg_min_null(value, line_no) FILTER (WHERE indicator = 'tests') AS tests,
               arg_min_null(value, line_no) FILTER (WHERE indicator = 'detections') AS detections
        FROM virology_reports
        WHERE pathogen = 'Influenza' AND pathogensubtype = 'total' AND indicator IN ('tests', 'detections')
        GROUP BY ALL)
)
SELECT * FROM pos
