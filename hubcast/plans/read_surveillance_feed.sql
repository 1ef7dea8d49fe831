-- Rate feed rows with location, ISO week end and the first reason a row is unusable.
WITH p AS (
    SELECT s.*, h.iso2_code AS loc, regexp_matches(s.yearweek, '^\d{4}-W\d{2}$') AS shaped
    FROM surv_rates s LEFT JOIN hub_locations h ON trim(s.countryname) = h.location_name
), q AS (
    SELECT *, CASE WHEN shaped THEN CAST(substr(yearweek, 1, 4) AS INT) END AS y,
              CASE WHEN shaped THEN CAST(substr(yearweek, 7, 2) AS INT) END AS w
    FROM p
), v AS (
    SELECT *, coalesce(shaped AND w >= 1 AND w <= weekofyear(make_date(y, 12, 28)), false) AS ok FROM q
)
SELECT survtype, countryname, loc AS location, yearweek,
       CASE WHEN ok THEN make_date(y, 1, 4) - (CAST(isodow(make_date(y, 1, 4)) AS INTEGER) - 1) + 7 * (w - 1) + 6 END AS week_end_date,
       indicator, age, value, pathogen,
       CASE WHEN NOT ok THEN 'bad_week' WHEN value IS NULL OR isnan(value) THEN 'no_value'
            WHEN loc IS NULL THEN 'unknown_country' END AS reason
FROM v
