-- Population per age band of hub countries in 2024, thousands to whole persons.
SELECT h.location_name, p.iso2_code, p.age_grp,
       CASE WHEN p.pop_total IS NULL OR isnan(p.pop_total) THEN NULL ELSE CAST(trunc(p.pop_total * 1000) AS BIGINT) END AS population
FROM pop_estimates p JOIN hub_locations h ON p.iso2_code = h.iso2_code WHERE p.pop_year = 2024
