-- uses: eligible_credits, readings
WITH defaults AS (
    SELECT DISTINCT ON (credit_hub_id) credit_hub_id, valid_from AS default_date, som_balance AS owed
    FROM readings
    SEMI JOIN eligible_credits USING (credit_hub_id)
    WHERE overdue_days > 90 AND som_balance > 0
    ORDER BY valid_from
),
checks AS (
    SELECT *, last_day(default_date + to_months(months_after)) AS day
    FROM (SELECT *, unnest(range(25))::INT AS months_after FROM defaults)
),
remains AS (
    SELECT DISTINCT ON (credit_hub_id, months_after) checks.*, least(greatest(som_balance, 0), owed) AS remaining
    FROM checks
    JOIN readings USING (credit_hub_id)
    WHERE day <= '2026-06-30' AND valid_from <= day AND som_balance IS NOT NULL
    ORDER BY valid_from DESC
)
SELECT
    date_trunc('quarter', default_date)::DATE AS default_quarter,
    months_after,
    count(*) AS credit_count,
    sum(owed) AS exposure,
    sum(owed - remaining) AS recovered,
    sum(owed - remaining) / sum(owed) AS recovery_rate
FROM remains
GROUP BY ALL
