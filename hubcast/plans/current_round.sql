-- Rows of the round flagged latest in the calendar.
SELECT * FROM model_output WHERE origin_date IN (
    SELECT origin_date FROM round_calendar WHERE lower(trim(is_latest)) = 'true')
