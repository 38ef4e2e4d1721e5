WITH entries AS (
    SELECT asset_id, project_id, unnest(impacts, recursive := true) FROM ml_assets WHERE asset_type = 'model'
), sums AS (
    SELECT asset_id,
        CASE WHEN suffix(feature, '_avg') THEN 'Averages' WHEN suffix(feature, '_count') THEN 'Counts'
            ELSE 'Other Features' END AS feature_group,
        project_id, sum(impact) AS impact
    FROM entries
    WHERE isfinite(impact)
    GROUP BY ALL
)
SELECT *, if(abs(sum(impact) OVER model) > 1e-9, impact / sum(impact) OVER model, NULL) AS share
FROM sums
WINDOW model AS (PARTITION BY asset_id)
