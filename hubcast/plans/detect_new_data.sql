-- Per case-count target: incoming latest week against the published one.
WITH inc AS (
    SELECT case_info || ' incidence' AS target, max(isoyw) AS w FROM case_counts
    WHERE agegroup_code = 'All' AND case_info IN ('ILI', 'ARI') GROUP BY 1
), pub AS (
    SELECT target, max(year_week) AS w FROM target_truth WHERE data_source = 'casecount_feed' GROUP BY 1
)
SELECT 'casecount_feed' AS data_source, inc.target, substr(CAST(inc.w AS VARCHAR), 1, 4) || '-W' || substr(CAST(inc.w AS VARCHAR), 5, 2) AS incoming_week,
       coalesce(pub.w, '2023-W30') AS published_week,
       (substr(CAST(inc.w AS VARCHAR), 1, 4) || '-W' || substr(CAST(inc.w AS VARCHAR), 5, 2)) IS DISTINCT FROM coalesce(pub.w, '2023-W30') AS updated
FROM inc LEFT JOIN pub ON inc.target = pub.target
