SELECT policy_id, weeks::INT AS weeks_to_renewal, date_trunc('week', end_date)::DATE AS renewal_week,
    renewal_week - 7 * weeks_to_renewal AS pred_point
FROM policies, generate_series(4, 36, 4) AS lead_times(weeks)
WHERE end_date IS NOT NULL
