WITH inputs AS (
    SELECT event_id, user_id, if(isfinite(value), value, 0) AS v, (v > 20)::INT AS long_session,
        CASE WHEN json_valid(props) THEN
            CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') THEN json_extract(props, '$.k')::DOUBLE END
        END AS k,
        -3 + 0.01 * v + 0.02 * coalesce(k, 0) + 0.5 * long_session AS z
    FROM events
)
SELECT event_id, user_id, long_session, 1 / (1 + exp(-z)) AS p_true, 1 / (1 + exp(z)) AS p_false FROM inputs
