SELECT policy_id, (end_date - effective_date + 1) / 365 AS exposure,
    least(greatest(if(isnan(incurred_claims), 0, coalesce(incurred_claims, 0)), 0), 15000) AS loss,
    year(effective_date)::INT AS uw_year, if(model_year > uw_year, 0, uw_year - model_year) AS vehicle_age,
    floor((effective_date - driver_dob) / 365.2425)::INT AS driver_age,
    ln(if(no_claim_bonus < 100, (100 - no_claim_bonus) / 100, NULL)) AS ncb_offset,
    if(loss > 0 AND claim_count > 0, loss / claim_count, NULL) AS severity
FROM policies
WHERE end_date IS NULL OR exposure > 0
