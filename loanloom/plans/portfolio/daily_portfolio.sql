-- uses: eligible_credits, daily_credit_snapshots
WITH totals AS (
    SELECT
        calendar.snapshot_date,
        branch.branch_id,
        count(held.credit_hub_id) AS credit_count,
        coalesce(sum(principal_balance), 0) AS principal_balance,
        sum(if(overdue_days > 0, principal_balance, 0)) AS par1_balance,
        sum(if(overdue_days > 30, principal_balance, 0)) AS par30_balance,
        sum(if(overdue_days > 90, principal_balance, 0)) AS par90_balance
    FROM (SELECT DISTINCT branch_id FROM eligible_credits) AS branch
    JOIN (SELECT DATE '2025-07-01' + n::INT AS snapshot_date FROM range(365) AS days(n)) AS calendar ON TRUE
    LEFT JOIN (SELECT * FROM daily_credit_snapshots JOIN eligible_credits USING (credit_hub_id)) AS held
        ON held.snapshot_date = calendar.snapshot_date AND held.branch_id IS NOT DISTINCT FROM branch.branch_id
    GROUP BY ALL
)
SELECT
    *,
    avg(principal_balance) OVER (PARTITION BY branch_id, last_day(snapshot_date) ORDER BY snapshot_date)
        AS month_to_date_average
FROM totals
