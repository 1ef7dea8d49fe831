-- Rebuild the ensemble now? n pending eligible models, m largest last membership.
WITH newest AS (
    SELECT file_path, max(submitted_at) AS ts FROM model_output GROUP BY file_path
), cur AS (
    SELECT DISTINCT m.* FROM model_output m JOIN newest n ON m.file_path = n.file_path AND m.submitted_at = n.ts
), elig AS (
    SELECT * FROM cur WHERE model_id IN (
        SELECT team_abbr || '-' || model_abbr FROM model_metadata
        WHERE lower(trim(team_model_designation)) IN ('primary', 'secondary'))
), lat AS (
    SELECT * FROM elig WHERE origin_date = (SELECT max(origin_date) FROM elig)
), ok AS (
    SELECT model_id, location FROM lat GROUP BY ALL
    HAVING bool_and(coalesce(value <= 30000 AND NOT isnan(value), false))
), mem AS (
    SELECT l.*, TRY_CAST(trim(output_type_id) AS DOUBLE) AS level FROM lat l
    JOIN ok ON l.model_id = ok.model_id AND l.location IS NOT DISTINCT FROM ok.location
), cells AS (
    SELECT DISTINCT target, location, horizon, model_id FROM mem
), grid AS (
    SELECT t.target, l.location, h.horizon
    FROM (SELECT DISTINCT target FROM cells) t, (SELECT DISTINCT location FROM cells) l, (SELECT DISTINCT horizon FROM cells) h
), em AS (
    SELECT g.target, g.location, g.horizon,
           coalesce(list_sort(list(c.model_id) FILTER (WHERE c.model_id IS NOT NULL)), []::VARCHAR[]) AS models
    FROM grid g LEFT JOIN cells c ON g.target IS NOT DISTINCT FROM c.target
        AND g.location IS NOT DISTINCT FROM c.location AND g.horizon IS NOT DISTINCT FROM c.horizon
    GROUP BY g.target, g.location, g.horizon
), r AS (
    SELECT event_id, ts, path,
           CASE WHEN starts_with(path, 'model-output/hub-baseline/') OR starts_with(path, 'model-output/hub-ensemble/') THEN 'baseline'
                WHEN regexp_matches(path, '^model-output/[^/]+/.+') THEN 'model_output'
                WHEN regexp_matches(path, '^model-metadata/[^/]+\.(yml|yaml)$') THEN 'metadata'
                WHEN starts_with(path, 'target-data/') AND NOT contains(path, 'latest-') THEN 'target_data'
                WHEN starts_with(path, 'model-evaluation/') AND NOT contains(path, 'latest-') THEN 'evaluation'
                ELSE 'discarded' END AS route
    FROM repo_changes
), o AS (
    SELECT *, CASE WHEN route IN ('baseline', 'model_output') THEN regexp_extract(path, '^model-output/([^/]+)/', 1)
                   WHEN route = 'metadata' THEN regexp_extract(path, '^model-metadata/([^/]+)\.(yml|yaml)$', 1) END AS owner
    FROM r
), routed AS (
    SELECT event_id, ts, route,
           CASE WHEN strpos(owner, '-') > 0 THEN split_part(owner, '-', 1) END AS team,
           CASE WHEN strpos(owner, '-') > 0 THEN substr(owner, strpos(owner, '-') + 1) END AS model,
           CASE WHEN route = 'target_data' THEN replace(regexp_replace(regexp_replace(
                    regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '^\d{4}-\d{2}-\d{2}-', ''), '_', ' ') END AS target,
           path
    FROM o
), eligible AS (
    SELECT team_abbr || '-' || model_abbr AS model_id FROM model_metadata
    WHERE lower(trim(team_model_designation)) IN ('primary', 'secondary')
), pending AS (
    SELECT DISTINCT team || '-' || model AS model_id FROM routed
    WHERE route = 'model_output' AND team || '-' || model IN (SELECT model_id FROM eligible)
), nm AS (
    SELECT (SELECT count(*) FROM pending) AS n, CAST(coalesce((SELECT max(len(models)) FROM em), 0) AS INTEGER) AS m
)
SELECT n, m, n >= 3 OR (n > 0 AND m >= 3) AS ready FROM nm
