-- Per registered model: whether it submitted for the current round.
WITH o AS (SELECT max(origin_date) AS d FROM round_calendar WHERE lower(trim(is_latest)) = 'true'),
e AS (SELECT DISTINCT team_abbr || '-' || model_abbr AS model_id FROM model_metadata
      WHERE team_abbr IS NOT NULL AND model_abbr IS NOT NULL)
SELECT e.model_id, o.d AS origin_date,
       CASE WHEN EXISTS (SELECT 1 FROM model_output m WHERE m.model_id = e.model_id AND m.origin_date = o.d)
            THEN 'exists' ELSE 'missing' END AS status
FROM e, o
