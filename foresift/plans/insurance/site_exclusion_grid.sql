WITH placed AS (
    SELECT * FROM policies WHERE isfinite(longitude + latitude) AND longitude BETWEEN -180 AND 180
        AND latitude BETWEEN -90 AND 90
), cells AS (
    SELECT floor(100 * longitude)::INT AS cell_x, floor(100 * latitude)::INT AS cell_y,
        (cell_x + 0.5::DOUBLE) / 100 AS center_lon, (cell_y + 0.5::DOUBLE) / 100 AS center_lat, count(*) AS n_policies
    FROM placed
    GROUP BY cell_x, cell_y
)
SELECT *
FROM cells
ANTI JOIN (FROM placed WHERE claim_count > 0) ON latitude BETWEEN center_lat - 0.01 AND center_lat + 0.01
    AND 2 * 6371000 * asin(least(1, sqrt(sin(radians(latitude - center_lat) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(center_lat)) * sin(radians(longitude - center_lon) / 2) ** 2))) <= 500
