WITH sales AS (
    SELECT grouping(c_mktsegment) = 1 AS is_total, coalesce(c_mktsegment, 'Total') AS segment,
        date_trunc('month', o_orderdate)::DATE AS month_start, sum(o_totalprice) AS amount
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice) AND c_mktsegment IS NOT NULL
    GROUP BY month_start, ROLLUP (c_mktsegment)
), months AS (
    SELECT is_total, segment,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM sales
    GROUP BY is_total, segment
), totals AS (
    SELECT is_total, segment, month_start, coalesce(amount, 0) AS revenue,
        if(row_number() OVER w >= 12, sum(revenue) OVER (w ROWS 11 PRECEDING), NULL) AS rolling_12,
        sum(revenue) OVER (PARTITION BY is_total, segment, year(month_start) ORDER BY month_start) AS ytd
    FROM months
    LEFT JOIN sales USING (is_total, segment, month_start)
    WINDOW w AS (PARTITION BY is_total, segment ORDER BY month_start)
)
SELECT *, 100 * (revenue / nullif(lag(revenue) OVER s, 0) - 1) AS mom_pct,
    100 * (revenue / nullif(lag(revenue, 12) OVER s, 0) - 1) AS yoy_pct,
    100 * (rolling_12 / nullif(lag(rolling_12, 12) OVER s, 0) - 1) AS rolling_yoy_pct,
    100 * (ytd / nullif(lag(ytd, 12) OVER s, 0) - 1) AS ytd_yoy_pct
FROM totals
WINDOW s AS (PARTITION BY is_total, segment ORDER BY month_start)
