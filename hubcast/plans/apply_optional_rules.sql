-- Missing grid pairs graded: administered doses at negative horizons are warnings.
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
)
SELECT *, CASE WHEN target = 'administered_doses' AND horizon < 0 THEN 'warning' ELSE 'error' END AS severity FROM missing
