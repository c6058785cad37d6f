-- uses: eligible_credits, bucketed_states, book_month_ends
SELECT DISTINCT ON (credit.credit_hub_id, month_end)
    credit.*,
    month_end,
    som_balance AS principal_balance,
    percents_som AS interest_balance,
    overdue_days,
    overdue_mainsumm_days,
    bucket
FROM eligible_credits AS credit
JOIN bucketed_states USING (credit_hub_id)
JOIN book_month_ends ON first_day <= month_end AND month_end < end_day
ORDER BY first_day DESC, loaded_at DESC, state_id DESC
