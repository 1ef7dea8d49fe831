-- One indicator for every age band with hub code and ISO week end date.
SELECT r.survtype, trim(r.countryname) AS location_name, h.iso2_code, r.yearweek, CASE WHEN regexp_matches(r.yearweek, '^\d{4}-W\d{2}$') AND CAST(substr(r.yearweek, 7, 2) AS INT) <= 53 THEN make_date(CAST(substr(r.yearweek, 1, 4) AS INT), 1, 4) - (CAST(isodow(make_date(CAST(substr(r.yearweek, 1, 4) AS INT), 1, 4)) AS INTEGER) - 1) + 7 * (CAST(substr(r.yearweek, 7, 2) AS INT) - 1) + 6 END AS week_end_date,
       r.indicator, r.age,
       CASE WHEN r.survtype = 'primary care syndromic' AND trim(r.countryname) IN ('Malta', 'Luxembourg', 'Cyprus')
            THEN r.value * 1000 ELSE r.value END AS value
FROM surv_rates r LEFT JOIN hub_locations h ON trim(r.countryname) = h.location_name
WHERE r.indicator = 'ILIconsultationrate'
