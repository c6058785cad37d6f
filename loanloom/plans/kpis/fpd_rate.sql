-- uses: first_payment_default, new_lending
SELECT
    disb_month, credit.branch_id, credit.client_status,
    count(*) AS credit_count,
    count(*) FILTER (fpd = 'yes') AS fpd_count,
    coalesce(sum(disbursed_summ_lcy), 0) AS disbursed_amount,
    coalesce(sum(disbursed_summ_lcy) FILTER (fpd = 'yes'), 0) AS fpd_amount,
    fpd_count / credit_count AS fpd_rate,
    fpd_amount / nullif(disbursed_amount, 0) AS fpd_amount_rate
FROM first_payment_default
JOIN new_lending AS credit USING (credit_id)
GROUP BY disb_month, credit.branch_id, credit.client_status
