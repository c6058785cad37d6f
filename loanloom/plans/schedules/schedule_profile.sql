WITH spaced AS (
    SELECT *, nullif(pay_date - lag(pay_date) OVER (PARTITION BY hub_id ORDER BY pay_date), 0) AS gap
    FROM (SELECT DISTINCT * FROM payment_schedule)
)
SELECT
    hub_id AS credit_hub_id,
    min(pay_date) AS first_pay_date,
    max(pay_date) AS last_pay_date,
    count(DISTINCT pay_date) AS instalment_count,
    max(gap)::INT AS longest_gap_days,
    coalesce(sum(main_summ), 0) AS scheduled_principal,
    coalesce(sum(percents_summ), 0) AS scheduled_interest,
    scheduled_principal - max(disbursed_summ_lcy) AS principal_difference
FROM spaced
LEFT JOIN credits ON credits.credit_hub_id = hub_id
GROUP BY hub_id
