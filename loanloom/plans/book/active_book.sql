-- uses: month_end_book
SELECT
    *,
    if(overdue_days > 0, principal_balance, 0) AS over_0,
    if(overdue_days > 30, principal_balance, 0) AS over_30,
    if(overdue_days > 90, principal_balance, 0) AS over_90
FROM month_end_book
WHERE principal_balance > 0
