-- uses: two_year_book
WITH branches AS (
    SELECT
        month_end,
        branch_id,
        sum(principal_balance) AS owed,
        sum(if(overdue_days > 30, principal_balance, 0)) AS over_30,
        sum(if(overdue_days > 90, principal_balance, 0)) AS over_90
    FROM two_year_book
    GROUP BY ALL
)
SELECT
    now.month_end,
    now.branch_id,
    now.owed AS principal_balance,
    now.over_30 / now.owed AS par30,
    now.over_90 / now.owed AS par90,
    max(now.over_30 / was.owed) FILTER (date_diff('month', was.month_end, now.month_end) = 2) AS lagged_par30,
    max(now.over_90 / was.owed) FILTER (date_diff('month', was.month_end, now.month_end) = 4) AS lagged_par90
FROM branches AS now
JOIN branches AS was ON was.branch_id IS NOT DISTINCT FROM now.branch_id
WHERE now.month_end >= '2025-06-30'
GROUP BY ALL
