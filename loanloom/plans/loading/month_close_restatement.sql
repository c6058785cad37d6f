-- uses: bucketed_states, book_month_ends, month_end_book
WITH reported AS (
    SELECT DISTINCT ON (credit_hub_id, month_end)
        credit_hub_id, month_end, state_id, som_balance AS then_balance, overdue_days AS then_days
    FROM bucketed_states
    JOIN book_month_ends ON first_day <= month_end AND month_end < end_day AND loaded_at < month_end + 4
    ORDER BY first_day DESC, loaded_at DESC, state_id DESC
)
SELECT
    month_end,
    branch_id,
    sum(if(then_balance > 0, then_balance, 0)) AS reported_balance,
    sum(if(principal_balance > 0, principal_balance, 0)) AS final_balance,
    sum(if(then_balance > 0 AND then_days > 30, then_balance, 0)) AS reported_par30_balance,
    sum(if(principal_balance > 0 AND overdue_days > 30, principal_balance, 0)) AS final_par30_balance,
    count(*) FILTER (
        state_id IS NULL OR then_balance IS DISTINCT FROM principal_balance OR then_days IS DISTINCT FROM overdue_days
    ) AS restated_credits
FROM month_end_book
LEFT JOIN reported USING (credit_hub_id, month_end)
GROUP BY ALL
