WITH dated AS (
    SELECT o_custkey, o_orderdate::DATE AS day FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), calendar AS (
    SELECT unnest(range(date_trunc('month', min(day)), max(day) - INTERVAL 3 MONTH, INTERVAL 1 MONTH))::DATE
        AS pred_point
    FROM dated
), months AS (
    SELECT c.o_custkey, pred_point, count(day) AS n
    FROM (SELECT o_custkey, min(day) AS first_day FROM dated GROUP BY ALL) c
    JOIN calendar ON pred_point > first_day
    LEFT JOIN dated d ON d.o_custkey = c.o_custkey AND date_trunc('month', day) = pred_point
    GROUP BY ALL
)
SELECT o_custkey, pred_point, sum(n) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)::BIGINT AS last_3,
    sum(n) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)::BIGINT AS next_3, (next_3 = 0)::INT AS churn
FROM months
WINDOW w AS (PARTITION BY o_custkey ORDER BY pred_point)
QUALIFY last_3 > 0
