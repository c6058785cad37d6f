-- uses: daily_credit_snapshots
SELECT
    credit_hub_id,
    branch_id,
    min(snapshot_date) AS start_date,
    max(snapshot_date) AS end_date,
    count(*)::INT AS unattended_days
FROM (
    SELECT *, snapshot_date - row_number() OVER (PARTITION BY credit_hub_id ORDER BY snapshot_date)::INT AS run
    FROM daily_credit_snapshots
    WHERE overdue_days > 0 AND user_hub_id IS NULL
)
JOIN credits USING (credit_hub_id)
GROUP BY credit_hub_id, branch_id, run
