WITH used AS (
    SELECT policy_id, current_premium, sum_insured, customer_tenure
    FROM policies
    WHERE isfinite(current_premium) AND isfinite(sum_insured) AND customer_tenure IS NOT NULL
)
SELECT *
FROM used a
ANTI JOIN used b
    ON b.current_premium >= a.current_premium AND b.sum_insured <= a.sum_insured
        AND b.customer_tenure >= a.customer_tenure
    AND (b.current_premium > a.current_premium OR b.sum_insured < a.sum_insured
        OR b.customer_tenure > a.customer_tenure)
