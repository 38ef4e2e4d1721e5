WITH names AS (
    SELECT asset_id, regexp_replace(lower(asset_name), '[\s\v\x{85}\pZ]{2,}', ' ', 'g') AS name
    FROM ml_assets
    WHERE asset_name IS NOT NULL
), counted AS (
    SELECT asset_id, substr(name, start, size) AS ngram, count(*) AS tf, count(*) OVER (PARTITION BY ngram) AS df
    FROM (SELECT *, unnest(range(1, length(name) - size + 2)) AS start FROM names, range(1, 4) AS sizes(size))
    GROUP BY 1, 2
), weighted AS (
    SELECT *, tf * (1 + ln((1 + (SELECT count(*) FROM names)) / (1 + df))) AS w FROM counted WHERE df >= 5
)
SELECT asset_id, ngram, df, w / sqrt(sum(w * w) OVER (PARTITION BY asset_id)) AS weight FROM weighted
