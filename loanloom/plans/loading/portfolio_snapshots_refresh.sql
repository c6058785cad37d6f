-- uses: described_states, portfolio_snapshots
WITH first_version AS (
    SELECT DISTINCT ON (credit_id, snapshot_date) * EXCLUDE (state_id, loaded_at)
    FROM described_states
    WHERE loaded_at < '2026-06-01'
    ORDER BY loaded_at DESC, state_id DESC
)
SELECT
    date_trunc('month', now.snapshot_date)::DATE AS snapshot_month,
    count(*) FILTER (was.credit_id IS NULL) AS inserted_rows,
    count(was.credit_id) FILTER (was IS DISTINCT FROM now) AS updated_rows,
    count(*) FILTER (was IS NOT DISTINCT FROM now) AS unchanged_rows,
    coalesce(sum(was.principal_balance), 0) AS principal_before,
    coalesce(sum(now.principal_balance), 0) AS principal_after
FROM portfolio_snapshots AS now
LEFT JOIN first_version AS was ON was.credit_id = now.credit_id AND was.snapshot_date = now.snapshot_date
GROUP BY ALL
