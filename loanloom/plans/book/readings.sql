-- uses: dated_states
SELECT *
FROM (
    SELECT DISTINCT ON (credit_hub_id, valid_from) credit_hub_id, valid_from, som_balance, percents_som, overdue_days
    FROM dated_states
    ORDER BY loaded_at DESC, state_id DESC
)
WHERE overdue_days IS NOT NULL
