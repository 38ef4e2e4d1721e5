WITH impacts AS (
    SELECT project_id, asset_id, e.feature, sum(e.impact) AS impact
    FROM (SELECT project_id, asset_id, unnest(impacts) AS e FROM ml_assets WHERE asset_type = 'model')
    WHERE project_id IS NOT NULL AND e.feature IS NOT NULL AND isfinite(e.impact)
    GROUP BY ALL
), models AS (
    SELECT project_id, asset_id, max(impact) AS peak, sum(greatest(impact, 0)) AS total FROM impacts GROUP BY ALL
    HAVING peak > 0
), grid AS (
    SELECT project_id, feature, impact, coalesce(impact / peak, 0) AS scaled, greatest(impact, 0) / total AS share
    FROM models
    JOIN (SELECT DISTINCT project_id, feature FROM impacts) USING (project_id)
    LEFT JOIN impacts USING (project_id, asset_id, feature)
)
SELECT project_id, feature, count(impact) AS n_models, min(scaled) AS impact_min, median(scaled) AS impact_median,
    max(scaled) AS impact_max, avg(share) AS mean_share
FROM grid
GROUP BY ALL
HAVING n_models > 0
