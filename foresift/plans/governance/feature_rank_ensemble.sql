WITH best AS (
    SELECT *
    FROM ml_assets
    WHERE asset_type = 'model' AND project_id IS NOT NULL AND isfinite(validation_score)
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY validation_score * if(metric = 'AUC', -1, 1),
        asset_id) <= 5
), ranked AS (
    SELECT project_id, asset_id, e.feature, sum(e.impact) AS impact,
        row_number() OVER (PARTITION BY asset_id ORDER BY sum(e.impact) DESC, e.feature) AS place
    FROM (SELECT project_id, asset_id, unnest(impacts) AS e FROM best)
    WHERE e.feature IS NOT NULL AND isfinite(e.impact)
    GROUP BY 1, 2, 3
), pooled AS (
    SELECT project_id, feature, sum(impact) AS total_impact, median(place) AS median_rank,
        sum(total_impact) OVER (PARTITION BY project_id ORDER BY total_impact DESC, feature) AS running
    FROM ranked
    GROUP BY 1, 2
)
SELECT project_id, feature, total_impact, median_rank,
    row_number() OVER (PARTITION BY project_id ORDER BY median_rank, feature)
        <= count(*) FILTER (running <= 0.95 * peak + 1e-9) OVER (PARTITION BY project_id) AS selected
FROM (SELECT *, max(running) OVER (PARTITION BY project_id) AS peak FROM pooled)
