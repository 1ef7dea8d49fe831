-- Rows of (model, location) groups whose every value is present and at most 30000.
SELECT m.* FROM model_output m
JOIN (SELECT model_id, location FROM model_output GROUP BY ALL
      HAVING bool_and(coalesce(value <= 30000 AND NOT isnan(value), false))) k
  ON m.model_id = k.model_id AND m.location IS NOT DISTINCT FROM k.location
