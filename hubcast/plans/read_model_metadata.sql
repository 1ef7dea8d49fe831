-- Model registry: stem, model id, normalised designation, contributor count, parse status.
SELECT file_name, regexp_replace(file_name, '\.(yml|yaml)$', '') AS stem,
       CASE WHEN team_abbr IS NOT NULL AND model_abbr IS NOT NULL THEN team_abbr || '-' || model_abbr END AS model_id,
       lower(trim(team_model_designation)) AS designation,
       CAST(coalesce(len(list_filter(list_transform(model_contributors, lambda x: trim(x.email)), lambda e: e IS NOT NULL AND e <> '')), 0)
            AS INTEGER) AS n_contributors,
       CASE WHEN team_abbr IS NULL OR model_abbr IS NULL OR team_model_designation IS NULL THEN 'unreadable'
            WHEN team_abbr || '-' || model_abbr <> regexp_replace(file_name, '\.(yml|yaml)$', '') THEN 'name_mismatch' END AS parse_error
FROM model_metadata
