-- uses: active_book, loan_loss_reserves
SELECT
    month_end,
    branch_id,
    coalesce(sum(owed), 0) AS principal_balance,
    coalesce(sum(over_30), 0) AS par30_balance,
    coalesce(sum(over_90), 0) AS par90_balance,
    coalesce(sum(reserve), 0) AS reserve_principal,
    coalesce(sum(reserve) FILTER (reserve_category = 'classified'), 0) AS classified_reserve,
    reserve_principal / nullif(principal_balance, 0) AS reserve_rate,
    reserve_principal / nullif(par30_balance, 0) AS par30_coverage,
    reserve_principal / nullif(par90_balance, 0) AS par90_coverage
FROM (
    SELECT month_end, branch_id, principal_balance AS owed, over_30, over_90 FROM active_book
    UNION ALL BY NAME
    SELECT last_day(end_month) AS month_end, branch_id, reserve_principal AS reserve, reserve_category
    FROM loan_loss_reserves
)
WHERE month_end >= '2025-07-01'
GROUP BY month_end, branch_id
