-- uses: eligible_credits, bucketed_states, assignments
WITH in_force AS (
    SELECT DISTINCT ON (credit_hub_id, snapshot_date)
        credit_hub_id, snapshot_date, som_balance AS principal_balance, percents_som AS interest_balance, overdue_days
    FROM bucketed_states
    SEMI JOIN eligible_credits USING (credit_hub_id)
    JOIN (SELECT DATE '2025-07-01' + n::INT AS snapshot_date FROM range(365) AS days(n))
        ON first_day <= snapshot_date AND snapshot_date < end_day
    ORDER BY first_day DESC, loaded_at DESC, state_id DESC
)
SELECT DISTINCT ON (credit_hub_id, snapshot_date) in_force.*, user_hub_id, officer_name, officer_type
FROM in_force
LEFT JOIN assignments ON hub_id = credit_hub_id AND snapshot_date BETWEEN start_date AND last_date
WHERE principal_balance > 0
ORDER BY start_date DESC, user_hub_id NULLS LAST, officer_type_id NULLS LAST
