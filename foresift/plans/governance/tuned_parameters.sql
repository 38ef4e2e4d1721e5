WITH models AS (
    SELECT * FROM ml_assets WHERE asset_type = 'model' AND project_id IS NOT NULL
), settings AS (
    SELECT project_id, asset_id, e.param, arg_max(e.setting, place) AS setting
    FROM (SELECT project_id, asset_id, unnest(params) AS e, generate_subscripts(params, 1) AS place FROM models)
    WHERE e.param IS NOT NULL AND e.setting IS NOT NULL
    GROUP BY ALL
)
SELECT asset_id, param, project_id, setting, n_settings
FROM models
JOIN (SELECT project_id, param, count(DISTINCT setting) AS n_settings FROM settings GROUP BY ALL) USING (project_id)
LEFT JOIN settings USING (project_id, asset_id, param)
WHERE n_settings > 1
