-- Each distinct changed path classified under the loose and strict rules.
SELECT path,
       CASE WHEN path = '' THEN 'ignored' WHEN starts_with(path, 'model-output/') THEN 'output'
            WHEN starts_with(path, 'model-metadata/') THEN 'metadata' ELSE 'invalid' END AS loose,
       CASE WHEN path = '' THEN 'ignored'
            WHEN starts_with(path, 'model-output/') AND (ends_with(path, '.csv') OR ends_with(path, '.parquet')) THEN 'output'
            WHEN starts_with(path, 'model-metadata/') AND (ends_with(path, '.yml') OR ends_with(path, '.yaml')) THEN 'metadata'
            ELSE 'invalid' END AS strict
FROM (SELECT DISTINCT path FROM repo_changes)
