WITH scored AS (
    SELECT treatment_ind = 1 AS treated, avg(binary_response) FILTER (treatment_ind = 0) OVER cell AS p0,
        avg(binary_response) FILTER (treatment_ind = 1) OVER cell AS p1, round(p1 - p0, 9) AS uplift
    FROM policies
    WHERE treatment_ind IN (0, 1) AND binary_response IN (0, 1)
    WINDOW cell AS (PARTITION BY distribution_channel, customer_tenure)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY treated ORDER BY uplift) - 1 AS r, count(*) OVER (PARTITION BY treated) AS n
    FROM scored
    WHERE uplift IS NOT NULL
)
SELECT if(n = 1, 1, greatest(1, ceil(10 * r / (n - 1))))::INT AS decile, count(*) FILTER (treated) AS n_treated,
    avg(p1) FILTER (treated) AS pred_treated, avg(uplift) FILTER (treated) AS uplift_treated,
    count(*) FILTER (NOT treated) AS n_control, avg(p0) FILTER (NOT treated) AS pred_control,
    avg(uplift) FILTER (NOT treated) AS uplift_control, pred_treated - pred_control AS prob_diff
FROM ranked
GROUP BY decile
HAVING n_treated > 0
