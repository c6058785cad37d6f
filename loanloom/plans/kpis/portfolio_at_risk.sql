-- uses: active_book
SELECT
    month_end, branch_id, office_id,
    count(*) AS credit_count,
    sum(principal_balance) AS principal_balance,
    sum(over_0) AS par1_balance,
    sum(over_30) AS par30_balance,
    sum(over_90) AS par90_balance,
    sum(over_0) / sum(principal_balance) AS par1,
    sum(over_30) / sum(principal_balance) AS par30,
    sum(over_90) / sum(principal_balance) AS par90
FROM active_book
GROUP BY ALL
