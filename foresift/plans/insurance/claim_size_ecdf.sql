WITH claims AS (
    SELECT incurred_claims AS x FROM policies WHERE claim_count > 0 AND isfinite(incurred_claims)
        AND incurred_claims > 0
)
SELECT claim_size, count(*) FILTER (x = claim_size) AS n_policies, avg((x <= claim_size)::INT) AS ecdf,
    sum(least(x, claim_size)) / sum(x) AS retained_share
FROM (SELECT DISTINCT x AS claim_size FROM claims), claims
GROUP BY ALL
