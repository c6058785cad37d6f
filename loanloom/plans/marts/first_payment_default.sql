-- uses: new_lending, dated_states
SELECT
    customer_id, credit.credit_id, product_id, disb_date, branch_id, office_id, first_pay_date,
    if(bool_or(overdue_days > 0 AND valid_from - first_pay_date BETWEEN 1 AND 15), 'yes', 'no') AS fpd,
    client_status
FROM new_lending AS credit
JOIN (SELECT hub_id AS credit_hub_id, min(pay_date) AS first_pay_date FROM payment_schedule GROUP BY ALL)
    USING (credit_hub_id)
LEFT JOIN dated_states USING (credit_hub_id)
GROUP BY ALL
