WITH bars AS (
    SELECT event_type AS symbol, date_trunc('minute', ts) AS bar_start, count(*) AS n_trades, sum(value) AS volume_sum,
        min(value) AS volume_min, max(value) AS volume_max, stddev_samp(value) AS volume_std
    FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), shares AS (
    SELECT *, volume_sum / nullif(sum(volume_sum) OVER (PARTITION BY symbol, bar_start::DATE), 0) AS day_share FROM bars
)
SELECT *, lead(day_share) OVER w AS share_fwd_1, lead(n_trades) OVER w AS trades_fwd_1,
    lag(day_share) OVER w AS share_bwd_1, lag(n_trades) OVER w AS trades_bwd_1
FROM shares
WINDOW w AS (PARTITION BY symbol ORDER BY bar_start)
