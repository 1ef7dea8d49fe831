-- One row per round, task, field and configured value, required or optional.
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
)
SELECT * FROM rules
