-- uses: issued_credits
SELECT
    * EXCLUDE (weighted_term),
    sum(disbursed_amount) OVER (PARTITION BY branch_id, client_status ORDER BY disb_month) AS year_to_date_amount,
    weighted_term
FROM (
    SELECT
        date_trunc('month', disb_date)::DATE AS disb_month, branch_id, client_status,
        count(*) AS credit_count,
        count(DISTINCT customer_id) AS customer_count,
        count(*) FILTER (closed_same_day = 'yes') AS same_day_count,
        coalesce(sum(disbursed_amount), 0) AS disbursed_amount,
        sum(disbursed_amount::DOUBLE * approved_period) FILTER (disbursed_amount > 0 AND approved_period > 0)
            / sum(disbursed_amount) FILTER (disbursed_amount > 0 AND approved_period > 0) AS weighted_term
    FROM issued_credits
    GROUP BY ALL
)
