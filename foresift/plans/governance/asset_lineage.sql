WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (SELECT asset_id AS child, unnest(parents) AS parent FROM ml_assets) WHERE parent IS NOT NULL
), paths(asset_id, ancestor_id, distance) USING KEY (asset_id, ancestor_id) AS (
    SELECT child, parent, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.asset_id, parent, distance + 1
    FROM paths p
    JOIN links ON child = p.ancestor_id
    WHERE NOT EXISTS (FROM recurring.paths known WHERE known.asset_id = p.asset_id AND known.ancestor_id = parent)
)
SELECT p.asset_id, ancestor_id, distance, a.asset_type AS ancestor_type,
    ancestor_id NOT IN (SELECT child FROM links) AS is_source
FROM paths p
LEFT JOIN ml_assets a ON a.asset_id = ancestor_id
WHERE p.asset_id <> ancestor_id
