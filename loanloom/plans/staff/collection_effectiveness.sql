-- uses: officer_timeline, eligible_credits, readings
WITH cases AS (
    SELECT
        officer_type,
        user_hub_id,
        last(som_balance ORDER BY valid_from) FILTER (valid_from <= start_date) AS owed_then,
        last(overdue_days ORDER BY valid_from) FILTER (valid_from <= start_date) AS days_then,
        last(som_balance ORDER BY valid_from) AS owed_now,
        last(overdue_days ORDER BY valid_from) AS days_now
    FROM officer_timeline
    SEMI JOIN eligible_credits USING (credit_hub_id)
    JOIN readings USING (credit_hub_id)
    WHERE officer_type != 'specialist'
        AND start_date BETWEEN '2025-07-01' AND '2026-06-30'
        AND valid_from <= least(end_date + 1, DATE '2026-06-30')
        AND som_balance IS NOT NULL
    GROUP BY credit_hub_id, start_date, officer_type, user_hub_id
)
SELECT
    officer_type,
    user_hub_id,
    count(*) AS case_count,
    count(*) FILTER (days_now <= 0) AS cured_count,
    sum(owed_then) AS opening_balance,
    sum(greatest(owed_then - owed_now, 0)) AS recovered,
    recovered / opening_balance AS recovery_rate
FROM cases
WHERE owed_then > 0 AND days_then > 0
GROUP BY officer_type, user_hub_id
