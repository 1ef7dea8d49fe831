-- Per truth source: date of the last import, its age and whether an import is due.
WITH s(source) AS (VALUES ('sentinel_feed'), ('casecount_feed'), ('severity_feed')),
i AS (
    SELECT regexp_extract(path, '^target-data/([^/]+)/', 1) AS source, CAST(timezone('UTC', max(ts)) AS DATE) AS d
    FROM repo_changes GROUP BY 1
)
SELECT s.source, i.d AS last_import, CAST(DATE '2025-06-06' - i.d AS INTEGER) AS days,
       i.d IS NULL OR DATE '2025-06-06' - i.d >= 3 AS due
FROM s LEFT JOIN i ON s.source = i.source
