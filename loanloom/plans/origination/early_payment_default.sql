-- uses: new_lending, dated_states
WITH instalments AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY hub_id ORDER BY pay_date)::INT AS instalment_no,
        hub_id IN (
            SELECT credit_hub_id FROM dated_states WHERE overdue_days > 0 AND valid_from - pay_date BETWEEN 1 AND 15
        ) AS missed
    FROM (SELECT DISTINCT hub_id, pay_date FROM payment_schedule WHERE pay_date IS NOT NULL)
    QUALIFY instalment_no <= 3
)
SELECT
    disb_month, product_id, instalment_no,
    count(*) AS at_risk_count,
    count(*) FILTER (missed) AS missed_count,
    avg(missed::INT) AS default_rate
FROM new_lending
JOIN instalments AS this ON hub_id = credit_hub_id
ANTI JOIN instalments AS earlier ON earlier.hub_id = this.hub_id AND earlier.pay_date < this.pay_date AND earlier.missed
WHERE pay_date <= '2026-06-15' AND (close_date IS NULL OR close_date >= pay_date)
GROUP BY ALL
