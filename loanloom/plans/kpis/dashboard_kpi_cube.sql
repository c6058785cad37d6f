-- uses: active_book
SELECT
    month_end,
    grouping(branch_id, product_id, client_status)::INT AS grouping_mask,
    branch_id, product_id, client_status,
    count(*) AS credit_count,
    count(DISTINCT customer_hub_id) AS borrower_count,
    sum(principal_balance) AS principal_balance,
    sum(over_0) / sum(principal_balance) AS par1,
    sum(over_30) / sum(principal_balance) AS par30,
    sum(over_90) / sum(principal_balance) AS par90
FROM active_book
GROUP BY month_end, CUBE (branch_id, product_id, client_status)
