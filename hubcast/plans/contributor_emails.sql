-- Distinct trimmed contributor addresses of readable metadata documents.
SELECT DISTINCT trim(c.email) AS email FROM (
    SELECT unnest(model_contributors) AS c FROM model_metadata
    WHERE team_abbr IS NOT NULL AND model_abbr IS NOT NULL AND team_model_designation IS NOT NULL)
WHERE trim(c.email) <> ''
