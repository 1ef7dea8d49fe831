-- Raw country keys of each feed with the hub location they map to and their row counts.
SELECT 'surv_rates' AS feed, r.countryname AS raw_key, h.iso2_code AS location, count(*) AS n_rows
FROM surv_rates r LEFT JOIN hub_locations h ON trim(r.countryname) = h.location_name GROUP BY ALL
UNION ALL
SELECT 'virology_reports', v.countryname, h.iso2_code, count(*)
FROM virology_reports v LEFT JOIN hub_locations h ON trim(v.countryname) = h.location_name GROUP BY ALL
UNION ALL
SELECT 'case_counts', c.country_code, h.iso2_code, count(*)
FROM case_counts c LEFT JOIN hub_locations h ON c.country_code = h.iso3_code GROUP BY ALL
