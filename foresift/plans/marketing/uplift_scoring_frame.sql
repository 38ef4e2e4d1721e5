SELECT policy_id, t AS treatment_ind, (t <> p.treatment_ind)::INT AS duplicated,
    if(isfinite(sum_insured), sum_insured * t, NULL) AS sum_insured_trt,
    if(isfinite(engine_capacity), engine_capacity * t, NULL) AS engine_capacity_trt,
    if(isfinite(current_premium), current_premium * t, NULL) AS current_premium_trt,
    no_claim_bonus * t AS no_claim_bonus_trt, customer_tenure * t AS customer_tenure_trt,
    if(t = 1, vehicle_make, NULL) AS vehicle_make_trt, if(t = 1, gender, NULL) AS gender_trt,
    if(t = 1, distribution_channel, NULL) AS distribution_channel_trt
FROM policies p, (VALUES (0), (1)) AS arms(t)
WHERE p.treatment_ind IN (0, 1)
