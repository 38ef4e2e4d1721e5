WITH deployments AS (
    SELECT *, list_distinct([c.capability FOR c IN checks IF c.enabled]) AS enabled,
        coalesce(100 * len(enabled) / nullif(list_unique([c.capability FOR c IN checks]), 0), 0) AS quality_score
    FROM ml_assets
    WHERE asset_type = 'deployment'
)
SELECT asset_id, quality_score, row_number() OVER (ORDER BY quality_score DESC, asset_id) AS row_no,
    (row_no + 9) // 10 AS page_no, (count(*) OVER () + 9) // 10 AS total_pages
FROM deployments
WHERE model_type IN ('Binary', 'Regression') AND importance IS DISTINCT FROM 'LOW' AND quality_score BETWEEN 25 AND 100
    AND list_contains(enabled, 'notifications') AND len([o FOR o IN owners IF ends_with(o, '@corp.example')]) > 0
    AND list_contains(owners, 'baba.quavezor@corp.example') IS NOT TRUE
