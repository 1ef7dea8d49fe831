-- Verdicts per (file, location) chunk, per file with chunk counts, and overall.
WITH t AS (
    SELECT round_index, model_tasks[1].task_ids[round_id].required[1] AS round_value,
           unnest(model_tasks) AS task, generate_subscripts(model_tasks, 1) - 1 AS task_index
    FROM round_tasks
), f AS (
    SELECT round_index, round_value, task_index, task.task_ids['target'].required[1] AS target,
           unnest(map_keys(task.task_ids)) AS field, unnest(map_values(task.task_ids)) AS spec
    FROM t
), rules AS (
    SELECT round_index, round_value, CAST(task_index AS INTEGER) AS task_index, target, field,
           unnest(list_distinct(spec.required)) AS value, true AS required FROM f
    UNION ALL
    SELECT round_index, round_value, CAST(task_index AS INTEGER), target, field,
           unnest(list_distinct(spec.optional)), false FROM f
), allowed AS (
    SELECT DISTINCT round_value, target, field, value FROM rules
    WHERE NOT required AND field IN ('target_end_date', 'pop_group')
), conf AS (SELECT DISTINCT round_value, target FROM rules),
v AS (
    SELECT DISTINCT file_path, round_id, target, 'target_end_date' AS field, strftime(target_end_date, '%Y-%m-%d') AS value
    FROM scenario_output
    UNION SELECT DISTINCT file_path, round_id, target, 'pop_group', pop_group FROM scenario_output
), g AS (
    SELECT p.round_value, p.target, p.value AS pop_group, TRY_CAST(h.value AS INTEGER) AS horizon
    FROM (SELECT DISTINCT round_value, target, value FROM rules WHERE NOT required AND field = 'pop_group') p
    JOIN (SELECT DISTINCT round_value, target, value FROM rules WHERE NOT required AND field = 'horizon') h
      ON p.round_value = h.round_value AND p.target = h.target
), groups AS (
    SELECT DISTINCT file_path, round_id, scenario_id, target, location, output_type_id FROM scenario_output
), expected AS (
    SELECT groups.*, g.pop_group, g.horizon FROM groups JOIN g ON groups.round_id = g.round_value AND groups.target = g.target
), missing AS (
    SELECT * FROM expected e WHERE NOT EXISTS (
        SELECT 1 FROM scenario_output p
        WHERE p.file_path IS NOT DISTINCT FROM e.file_path AND p.round_id IS NOT DISTINCT FROM e.round_id
          AND p.scenario_id IS NOT DISTINCT FROM e.scenario_id AND p.target IS NOT DISTINCT FROM e.target
          AND p.location IS NOT DISTINCT FROM e.location AND p.output_type_id IS NOT DISTINCT FROM e.output_type_id
          AND p.pop_group IS NOT DISTINCT FROM e.pop_group AND p.horizon IS NOT DISTINCT FROM e.horizon)
), dom AS (
    SELECT v.file_path, v.round_id, v.target, v.field, v.value, 'not_allowed' AS reason FROM v
    WHERE EXISTS (SELECT 1 FROM conf WHERE conf.round_value = v.round_id AND conf.target = v.target)
      AND NOT EXISTS (SELECT 1 FROM allowed a WHERE a.round_value = v.round_id AND a.target = v.target
                      AND a.field = v.field AND a.value IS NOT DISTINCT FROM v.value)
    UNION ALL
    SELECT s.file_path, s.round_id, s.target, NULL, NULL, 'unconfigured'
    FROM (SELECT DISTINCT file_path, round_id, target FROM scenario_output) s
    WHERE NOT EXISTS (SELECT 1 FROM conf WHERE conf.round_value = s.round_id AND conf.target = s.target)
), graded AS (
    SELECT *, CASE WHEN target = 'administered_doses' AND horizon < 0 THEN 'warning' ELSE 'error' END AS severity FROM missing
), chunks AS (
    SELECT DISTINCT file_path, location, round_id, target FROM scenario_output
), bad AS (
    SELECT DISTINCT c.file_path, c.location FROM chunks c JOIN dom d ON c.file_path = d.file_path
        AND c.round_id IS NOT DISTINCT FROM d.round_id AND c.target IS NOT DISTINCT FROM d.target
    UNION
    SELECT DISTINCT file_path, location FROM graded WHERE severity = 'error'
), verdicts AS (
    SELECT c.file_path, c.location, b.file_path IS NOT NULL AS bad
    FROM (SELECT DISTINCT file_path, location FROM chunks) c
    LEFT JOIN bad b ON c.file_path = b.file_path AND c.location IS NOT DISTINCT FROM b.location
)
SELECT 'chunk' AS level, file_path, location, NOT bad AS valid,
       CAST(NULL AS BIGINT) AS valid_chunks, CAST(NULL AS BIGINT) AS invalid_chunks
FROM verdicts
UNION ALL
SELECT 'file', file_path, NULL, bool_and(NOT bad), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM verdicts GROUP BY file_path
UNION ALL
SELECT 'all', NULL, NULL, bool_and(NOT bad), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM verdicts
