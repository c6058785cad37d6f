-- uses: active_book
WITH borrowers AS (
    SELECT
        month_end,
        customer_hub_id,
        count(*) AS credit_count,
        sum(principal_balance + coalesce(interest_balance, 0)) AS exposure,
        max(overdue_days) AS worst_overdue_days,
        exposure / nullif(sum(exposure) OVER (PARTITION BY month_end), 0) AS portfolio_share
    FROM active_book
    GROUP BY month_end, customer_hub_id
)
SELECT
    month_end,
    row_number() OVER (PARTITION BY month_end ORDER BY exposure DESC, customer_hub_id)::INT AS exposure_rank,
    * EXCLUDE (month_end)
FROM borrowers
WHERE customer_hub_id IS NOT NULL
QUALIFY exposure_rank <= 20
