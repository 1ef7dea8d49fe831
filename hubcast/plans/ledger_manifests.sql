-- Upload documents of the pending ledger: team -> models -> paths, target -> paths, or one flat list.
WITH r AS (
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
), ledger AS (
    SELECT DISTINCT route, team, model, target, path FROM routed WHERE route <> 'discarded'
), k AS (
    SELECT route,
           CASE WHEN route IN ('model_output', 'baseline') THEN team WHEN route = 'target_data' THEN target END AS group_key,
           CASE WHEN route IN ('model_output', 'baseline') THEN model END AS model,
           path
    FROM ledger
), per_model AS (
    SELECT route, group_key, model, list_sort(list(DISTINCT path)) AS paths FROM k GROUP BY ALL
)
SELECT route, group_key, list({'model': model, 'paths': paths} ORDER BY model NULLS FIRST) AS entries
FROM per_model GROUP BY route, group_key
