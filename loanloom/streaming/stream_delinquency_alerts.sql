-- uses: eligible_credits, dated_states, assignments
SELECT DISTINCT ON (credit_hub_id, threshold_days)
    credit_hub_id, threshold_days, valid_from AS crossed_on, som_balance AS principal_balance, user_hub_id, officer_type
FROM dated_states
SEMI JOIN eligible_credits USING (credit_hub_id)
JOIN (VALUES (30), (60), (90)) AS thresholds(threshold_days) ON overdue_days > threshold_days
LEFT JOIN assignments ON hub_id = credit_hub_id AND valid_from BETWEEN start_date AND last_date
ORDER BY valid_from, loaded_at DESC, state_id DESC, start_date DESC, user_hub_id NULLS LAST, officer_type_id NULLS LAST
