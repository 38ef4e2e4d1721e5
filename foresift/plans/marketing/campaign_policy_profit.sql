WITH scored AS (
    SELECT *, avg(binary_response) FILTER (treatment_ind = 0) OVER cell AS p0,
        avg(binary_response) FILTER (treatment_ind = 1) OVER cell AS p1, round(p1 - p0, 9) AS uplift
    FROM policies
    WHERE treatment_ind IN (0, 1) AND binary_response IN (0, 1)
    WINDOW cell AS (PARTITION BY distribution_channel, customer_tenure)
), decided AS (
    SELECT *, CASE strategy WHEN 'as_delivered' THEN treatment_ind = 1 WHEN 'constant' THEN uplift > 0.1
        WHEN 'break_even' THEN uplift > round(offer_cost / offer_value, 9) ELSE false END AS contacted
    FROM (VALUES ('none'), ('as_delivered'), ('constant'), ('break_even')) AS strategies(strategy)
    LEFT JOIN scored ON uplift IS NOT NULL AND offer_value > 0 AND offer_cost IS NOT NULL
)
SELECT strategy, count(*) FILTER (contacted) AS n_contacted, sum(if(contacted, offer_cost, 0))::BIGINT AS cost,
    coalesce(sum(if(contacted, offer_value * p1 - offer_cost, offer_value * p0)), 0) AS expected_profit
FROM decided
GROUP BY ALL
