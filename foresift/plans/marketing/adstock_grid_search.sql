WITH weeks AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY week_start) AS place
    FROM (SELECT DISTINCT * FROM marketing_weeks)
), spends AS (
    SELECT market_id, place, unnest(['tv', 'ooh', 'print', 'search', 'social']) AS channel,
        unnest([tv_spend, ooh_spend, print_spend, search_spend, social_spend]) AS spend
    FROM weeks
), weights AS (
    SELECT length_weeks, peak::INT AS peak, decay::DOUBLE AS decay, back, decay ** ((back - peak) ** 2) AS w,
        sum(w) OVER (PARTITION BY length_weeks, peak, decay) AS total
    FROM (VALUES (4), (8), (12)) a(length_weeks), range(4) b(peak), (VALUES (0.6), (0.8)) c(decay), range(12) d(back)
    WHERE back < length_weeks
), adstocks AS (
    SELECT market_id, channel, length_weeks, peak, decay, place + back AS place,
        sum(w * if(isfinite(spend), spend, 0)) / max(total) AS raw, if(raw < 1, 0, raw) AS adstock
    FROM spends, weights
    GROUP BY 1, 2, 3, 4, 5, 6
), scored AS (
    SELECT market_id, channel, length_weeks, peak, decay, corr(adstock, revenue) AS correlation
    FROM adstocks
    JOIN weeks USING (market_id, place)
    WHERE isfinite(revenue)
    GROUP BY 1, 2, 3, 4, 5
    HAVING min(adstock) < max(adstock) AND min(revenue) < max(revenue)
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY market_id, channel) - 1e-6
)
SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY market_id, channel ORDER BY length_weeks, peak, decay) = 1
