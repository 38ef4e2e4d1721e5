WITH sites AS (
    SELECT policy_id, distribution_channel AS site_class, radians(longitude) AS x, radians(latitude) AS y
    FROM policies
    WHERE isfinite(longitude + latitude) AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
        AND distribution_channel IS NOT NULL
), near AS (
    SELECT a.policy_id, b.site_class, count(*) AS n
    FROM sites a
    JOIN sites b ON b.y BETWEEN a.y - 0.0001 AND a.y + 0.0001
    WHERE 2 * 6371000
        * asin(least(1, sqrt(sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2))) <= 200
    GROUP BY ALL
)
SELECT policy_id, site_class, coalesce(n, 0) AS n_overlaps, n_overlaps > 0 AS suitable
FROM (SELECT policy_id FROM sites)
CROSS JOIN (SELECT DISTINCT site_class FROM sites)
LEFT JOIN near USING (policy_id, site_class)
