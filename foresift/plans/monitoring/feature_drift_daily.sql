WITH requests AS (
    SELECT *, log_day < min(log_day) OVER (PARTITION BY deployment_id) + 7 AS in_baseline
    FROM (SELECT DISTINCT request_id, deployment_id, ts::DATE AS log_day, features, score FROM prediction_log)
), numbers AS (
    SELECT *, unnest(['amount', 'score']) AS feature, unnest([features.amount, score]) AS x FROM requests
), edges AS (
    SELECT deployment_id, feature, list(x ORDER BY x) AS xs
    FROM numbers
    WHERE in_baseline AND isfinite(x)
    GROUP BY ALL
), deciles AS (
    SELECT deployment_id, feature, [xs[ceil(k * len(xs) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts FROM edges
), binned AS (
    SELECT deployment_id, log_day, in_baseline, feature,
        if(isfinite(x), coalesce(len([cut FOR cut IN cuts IF cut < x]), 0)::VARCHAR, NULL) AS bin
    FROM numbers
    LEFT JOIN deciles USING (deployment_id, feature)
    UNION ALL SELECT deployment_id, log_day, in_baseline, 'channel', features.channel FROM requests
), counted AS (
    SELECT d.deployment_id, d.log_day, feature, bin, count(*) FILTER (NOT in_baseline) + 0.5 AS today,
        count(*) FILTER (in_baseline) + 0.5 AS usual
    FROM (SELECT DISTINCT deployment_id, log_day FROM requests WHERE NOT in_baseline) d
    JOIN binned b ON b.deployment_id = d.deployment_id AND (in_baseline OR b.log_day = d.log_day)
    GROUP BY ALL
), shares AS (
    SELECT *, today / sum(today) OVER cell AS p, usual / sum(usual) OVER cell AS q, (p + q) / 2 AS m
    FROM counted
    WINDOW cell AS (PARTITION BY deployment_id, log_day, feature)
)
SELECT deployment_id, log_day, feature, sum((p - q) * ln(p / q)) AS psi, sum(p * ln(p / q)) AS kl,
    sum(p * ln(p / m) + q * ln(q / m)) / 2 AS js, sqrt(sum((sqrt(p) - sqrt(q)) ** 2) / 2) AS hellinger,
    sum(abs(p - q)) / 2 AS dissimilarity, if(psi < 0.2, 'green', if(feature = 'channel', 'orange', 'red')) AS risk
FROM shares
GROUP BY 1, 2, 3
