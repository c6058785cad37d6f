-- uses: eligible_credits
WITH customers AS (
    SELECT
        customer_hub_id,
        disb_month AS cohort_month,
        unnest(range(date_diff('month', disb_month, DATE '2026-07-01')))::INT AS months_since
    FROM eligible_credits
    WHERE client_status = 'new' AND customer_hub_id IS NOT NULL AND disb_date <= '2026-06-30'
)
SELECT
    cohort_month,
    months_since,
    count(DISTINCT customers.customer_hub_id) AS cohort_size,
    count(*) FILTER (disb_month = cohort_month + to_months(months_since)) AS repeat_count,
    coalesce(sum(disbursed_summ_lcy) FILTER (disb_month = cohort_month + to_months(months_since)), 0) AS repeat_amount,
    count(DISTINCT later.customer_hub_id) AS returned_customers,
    returned_customers / cohort_size AS returned_share
FROM customers
LEFT JOIN eligible_credits AS later
    ON later.customer_hub_id = customers.customer_hub_id
    AND client_status = 'repeat'
    AND disb_month <= cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since
