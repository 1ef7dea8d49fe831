-- Rows of the largest origin date.
SELECT * FROM model_output WHERE origin_date = (SELECT max(origin_date) FROM model_output)
