-- uses: eligible_credits, bucketed_states, book_month_ends
WITH by_number AS (
    SELECT DISTINCT ON (state.credit_id, month_end)
        state.credit_id, month_end, bucket, som_balance, product_id, branch_id, office_id, client_status
    FROM bucketed_states AS state
    JOIN eligible_credits USING (credit_hub_id)
    JOIN book_month_ends ON first_day <= month_end AND month_end < end_day
    ORDER BY first_day DESC, loaded_at DESC, state_id DESC
)
SELECT
    later.credit_id, later.product_id, earlier.bucket AS previous_bucket, later.bucket AS current_bucket,
    later.som_balance AS principal_balance, later.month_end, later.branch_id, later.office_id, later.client_status
FROM by_number AS earlier
JOIN by_number AS later ON later.credit_id = earlier.credit_id AND later.month_end = last_day(earlier.month_end + 1)
