-- uses: bucketed_states
SELECT DISTINCT ON (credit_hub_id)
    credit_hub_id, state_id, valid_from, som_balance, percents_som, overdue_days,
    max(overdue_days) OVER (PARTITION BY credit_hub_id) AS worst_overdue_days
FROM bucketed_states
WHERE first_day < end_day
ORDER BY first_day DESC, loaded_at DESC, state_id DESC
