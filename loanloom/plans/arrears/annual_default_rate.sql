-- uses: active_book
WITH defaults AS (
    SELECT credit_hub_id, first(principal_balance ORDER BY month_end) AS defaulted
    FROM active_book
    WHERE month_end > '2025-06-30' AND overdue_days > 90
    GROUP BY ALL
)
SELECT
    product_id,
    bucket,
    count(*) AS credit_count,
    sum(principal_balance) AS opening_balance,
    count(defaulted) AS default_count,
    coalesce(sum(defaulted), 0) AS balance_at_default,
    default_count / credit_count AS default_rate,
    balance_at_default / opening_balance AS balance_default_rate
FROM active_book
LEFT JOIN defaults USING (credit_hub_id)
WHERE month_end = '2025-06-30' AND coalesce(overdue_days, 0) <= 90
GROUP BY product_id, bucket
