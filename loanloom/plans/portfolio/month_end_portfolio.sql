-- uses: month_end_book
SELECT
    credit_hub_id, month_end, customer_hub_id, product_id, branch_id, office_id, client_status,
    principal_balance, interest_balance, overdue_days, bucket, (principal_balance > 0) IS TRUE AS active
FROM month_end_book
