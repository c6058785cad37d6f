-- uses: eligible_credits, readings
WITH overdue AS (
    SELECT this.*, min(clear.valid_from) AS end_date
    FROM readings AS this
    SEMI JOIN eligible_credits USING (credit_hub_id)
    LEFT JOIN readings AS clear
        ON clear.credit_hub_id = this.credit_hub_id AND clear.valid_from > this.valid_from AND clear.overdue_days <= 0
    WHERE this.overdue_days > 0
    GROUP BY ALL
),
episodes AS (
    SELECT
        credit_hub_id,
        min(valid_from) AS start_date,
        end_date,
        first(som_balance ORDER BY valid_from) AS opening_balance,
        max(overdue_days) AS peak_overdue_days
    FROM overdue
    GROUP BY ALL
)
SELECT
    episodes.credit_hub_id,
    row_number() OVER (PARTITION BY episodes.credit_hub_id ORDER BY start_date)::INT AS episode_no,
    start_date, end_date, opening_balance, peak_overdue_days,
    CASE WHEN end_date IS NULL THEN 'open' WHEN som_balance <= 0 THEN 'repaid' ELSE 'cured' END AS outcome
FROM episodes
LEFT JOIN readings ON readings.credit_hub_id = episodes.credit_hub_id AND valid_from = end_date
