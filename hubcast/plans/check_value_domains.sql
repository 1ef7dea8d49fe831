-- Projection end dates and population groups outside the configured lists, and unconfigured targets.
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
)
SELECT v.file_path, v.round_id, v.target, v.field, v.value, 'not_allowed' AS reason FROM v
WHERE EXISTS (SELECT 1 FROM conf WHERE conf.round_value = v.round_id AND conf.target = v.target)
  AND NOT EXISTS (SELECT 1 FROM allowed a WHERE a.round_value = v.round_id AND a.target = v.target
                  AND a.field = v.field AND a.value IS NOT DISTINCT FROM v.value)
UNION ALL
SELECT s.file_path, s.round_id, s.target, NULL, NULL, 'unconfigured'
FROM (SELECT DISTINCT file_path, round_id, target FROM scenario_output) s
WHERE NOT EXISTS (SELECT 1 FROM conf WHERE conf.round_value = s.round_id AND conf.target = s.target)
