-- Calendar with the next round appended one week after the current one, flag moved to it.
WITH c AS (SELECT *, lower(trim(is_latest)) = 'true' AS cur FROM round_calendar)
SELECT origin_date, horizon, submission_round, 'False' AS is_latest, target_end_date FROM c
UNION ALL
SELECT origin_date + 7, horizon, submission_round + 1, 'True', target_end_date + 7 FROM c WHERE cur
