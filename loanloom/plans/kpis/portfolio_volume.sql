-- uses: active_book
WITH products AS (
    SELECT
        month_end,
        product_id,
        count(*) AS credit_count,
        sum(principal_balance) AS principal_balance,
        coalesce(sum(interest_balance), 0) AS interest_balance
    FROM active_book
    GROUP BY ALL
)
SELECT
    now.*,
    now.principal_balance / sum(now.principal_balance) OVER (PARTITION BY now.month_end) AS portfolio_share,
    if(now.month_end = '2025-06-30', NULL, now.principal_balance - coalesce(was.principal_balance, 0))
        AS principal_change
FROM products AS now
LEFT JOIN products AS was ON was.product_id = now.product_id AND last_day(was.month_end + 1) = now.month_end
