-- uses: active_book
WITH population AS (
    SELECT
        credit_hub_id,
        if(overdue_days > 30, 'overdue', 'performing') AS stratum,
        branch_id,
        principal_balance,
        sum(principal_balance) OVER (PARTITION BY stratum ORDER BY credit_hub_id) AS cumulative_balance
    FROM active_book
    WHERE month_end = '2026-06-30'
),
points AS (
    SELECT stratum, unnest(range(step // 2, ceil(length)::BIGINT + 1, step)) AS point
    FROM (
        SELECT stratum, if(stratum = 'overdue', 200000, 1000000) AS step, max(cumulative_balance) AS length
        FROM population
        GROUP BY ALL
    )
)
SELECT population.*, count(*) AS hit_count
FROM population
JOIN points USING (stratum)
WHERE cumulative_balance - principal_balance < point AND point <= cumulative_balance
GROUP BY ALL
