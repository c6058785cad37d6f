-- uses: eligible_credits, bucketed_states
-- The active book at the month ends of the report period and of the year before it.
SELECT *
FROM (
    SELECT DISTINCT ON (credit_hub_id, month_end)
        credit_hub_id, product_id, branch_id, month_end, som_balance AS principal_balance, overdue_days, bucket
    FROM eligible_credits
    JOIN bucketed_states USING (credit_hub_id)
    JOIN (SELECT last_day(DATE '2024-06-01' + to_months(n::INT)) AS month_end FROM range(25) AS months(n))
        ON first_day <= month_end AND month_end < end_day
    ORDER BY first_day DESC, loaded_at DESC, state_id DESC
)
WHERE principal_balance > 0
