-- Rows of models designated primary or secondary in their metadata.
SELECT * FROM model_output WHERE model_id IN (
    SELECT team_abbr || '-' || model_abbr FROM model_metadata
    WHERE lower(trim(team_model_designation)) IN ('primary', 'secondary'))
