-- uses: eligible_credits
SELECT
    credit_hub_id, customer_hub_id, disb_date, credit_no, client_status,
    lag(credit_hub_id) OVER in_order AS previous_credit_hub_id,
    (disb_date - lag(disb_date) OVER in_order)::INT AS days_since_previous,
    CASE WHEN disb_date IS NOT NULL THEN (
        SELECT count(*)
        FROM eligible_credits AS earlier
        WHERE earlier.customer_hub_id IS NOT DISTINCT FROM this.customer_hub_id
            AND earlier.credit_no < this.credit_no
            AND (earlier.close_date IS NULL OR earlier.close_date > this.disb_date)
    ) END AS open_earlier_credits
FROM eligible_credits AS this
WINDOW in_order AS (PARTITION BY customer_hub_id ORDER BY credit_no)
