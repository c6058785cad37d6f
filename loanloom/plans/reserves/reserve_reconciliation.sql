-- uses: active_book, period_reserves
WITH reserved AS (
    SELECT
        credit_hub_id,
        month_end,
        sum(coalesce(reserve_summ_n, 0)) AS reserve_principal,
        max(reserve_type_id) AS reserve_class
    FROM period_reserves
    GROUP BY ALL
)
SELECT
    credit_hub_id,
    month_end,
    CASE
        WHEN reserve_principal IS NULL THEN 'no_reserve'
        WHEN principal_balance IS NULL THEN 'no_balance'
        WHEN reserve_principal > principal_balance THEN 'over_reserved'
        WHEN overdue_days > 90 AND (reserve_class BETWEEN 4 AND 6) IS NOT TRUE THEN 'under_classified'
    END AS finding,
    principal_balance, overdue_days, reserve_principal, reserve_class
FROM active_book
FULL JOIN reserved USING (credit_hub_id, month_end)
WHERE month_end >= '2025-07-01' AND finding IS NOT NULL
