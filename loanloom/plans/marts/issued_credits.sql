-- uses: new_lending
SELECT
    customer_id, credit_id, product_id, disbursed_summ_lcy AS disbursed_amount, approved_period, disb_date,
    if(close_date = disb_date, 'yes', 'no') AS closed_same_day,
    client_status, officer_fullname, branch_id, office_id
FROM new_lending
