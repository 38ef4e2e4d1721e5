SELECT project_id, asset_id, metric, validation_score, row_number() OVER best::INT AS model_rank,
    abs(validation_score - first(validation_score) OVER best) AS gap_to_best
FROM ml_assets
WHERE asset_type = 'model' AND project_id IS NOT NULL AND isfinite(validation_score)
WINDOW best AS (
    PARTITION BY project_id
    ORDER BY validation_score * if(regexp_matches(
        lower(metric),
        '\b(auc|area under|accuracy|precision|recall|f1|mcc|kolmogorov-smirnov|rate@top|lift|gini|r squared|r2|fve|silhouette)'
    ), -1, 1), asset_id
)
QUALIFY model_rank <= 3
