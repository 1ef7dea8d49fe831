-- Per expected source and target: newest snapshot date in the change log against the last Friday.
WITH e(data_source, target) AS (
    VALUES ('sentinel_feed', 'ILI incidence'), ('sentinel_feed', 'ARI incidence'),
           ('casecount_feed', 'ILI incidence'), ('casecount_feed', 'ARI incidence'),
           ('severity_feed', 'hospital admissions')
), s AS (
    SELECT regexp_extract(path, '^target-data/([^/]+)/snapshots/(\d{4}-\d{2}-\d{2})-([^/]+)\.csv$', 1) AS data_source,
           replace(regexp_extract(path, '^target-data/([^/]+)/snapshots/(\d{4}-\d{2}-\d{2})-([^/]+)\.csv$', 3), '_', ' ') AS target,
           TRY_CAST(regexp_extract(path, '^target-data/([^/]+)/snapshots/(\d{4}-\d{2}-\d{2})-([^/]+)\.csv$', 2) AS DATE) AS d
    FROM repo_changes
), n AS (SELECT data_source, target, max(d) AS newest FROM s WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT e.data_source, e.target, n.newest, DATE '2025-06-06' - CAST((CAST(isodow(DATE '2025-06-06') AS INTEGER) + 2) % 7 AS INTEGER) AS last_friday, coalesce(n.newest >= DATE '2025-06-06' - CAST((CAST(isodow(DATE '2025-06-06') AS INTEGER) + 2) % 7 AS INTEGER), false) AS fresh
FROM e LEFT JOIN n ON e.data_source = n.data_source AND e.target = n.target
