-- Incidence per 100,000 from the case-count feed pivoted to case and coverage columns.
WITH r AS (
    SELECT *, CASE WHEN isnan(reported_cases) THEN NULL ELSE reported_cases END AS ord
    FROM case_counts WHERE agegroup_code = 'All' AND case_info IN ('ILI', 'ARI')
), w AS (
    SELECT country_code, isoyw, iso_weekstartdate,
           arg_max(struct_pack(c := reported_cases, p := pop_cov), ord) FILTER (WHERE case_info = 'ILI') AS ili,
           arg_max(struct_pack(c := reported_cases, p := pop_cov), ord) FILTER (WHERE case_info = 'ARI') AS ari
    FROM r GROUP BY ALL
), l AS (
    SELECT country_code, isoyw, iso_weekstartdate, 'ILI' AS disease, ili.c AS cases, ili.p AS pop FROM w
    UNION ALL SELECT country_code, isoyw, iso_weekstartdate, 'ARI', ari.c, ari.p FROM w
)
SELECT disease || ' incidence' AS target, h.iso2_code AS location, iso_weekstartdate + 6 AS truth_date,
       substr(CAST(isoyw AS VARCHAR), 1, 4) || '-W' || substr(CAST(isoyw AS VARCHAR), 5, 2) AS year_week, cases / pop * 100000 AS value
FROM l JOIN hub_locations h ON l.country_code = h.iso3_code
WHERE isoyw >= 202330 AND pop > 0 AND cases IS NOT NULL AND NOT isnan(cases)
