-- uses: eligible_credits, readings
WITH observed AS (
    SELECT *, greatest(disb_date, least(close_date, DATE '2026-06-30')) AS last_seen
    FROM eligible_credits
    WHERE disb_date <= '2026-06-30'
),
durations AS (
    SELECT
        client_status,
        min(valid_from) IS NOT NULL AS defaulted,
        date_diff('month', disb_month, coalesce(min(valid_from), last_seen)) AS duration
    FROM observed
    LEFT JOIN readings
        ON readings.credit_hub_id = observed.credit_hub_id
        AND overdue_days > 90
        AND valid_from BETWEEN disb_date AND last_seen
    GROUP BY observed.credit_hub_id, client_status, disb_month, last_seen
)
SELECT
    client_status,
    mob,
    count(*) AS at_risk_count,
    count(*) FILTER (duration = mob AND defaulted) AS default_count,
    count(*) FILTER (duration = mob AND NOT defaulted) AS censored_count,
    product(1 - default_count / at_risk_count) OVER (PARTITION BY client_status ORDER BY mob) AS survival
FROM (SELECT *, unnest(range(duration + 1))::INT AS mob FROM durations)
GROUP BY client_status, mob
