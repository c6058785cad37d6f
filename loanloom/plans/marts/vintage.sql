-- uses: new_lending, book_month_ends, bucketed_states
SELECT DISTINCT ON (credit.credit_id, month_end)
    customer_id, credit.credit_id, product_id, disb_date, disb_month, disbursed_summ_lcy AS disbursed_amount,
    month_end, date_diff('month', disb_month, month_end)::INT AS mob,
    som_balance AS principal_balance_eom, overdue_days AS overdue_days_eom,
    if(overdue_days > 0, som_balance, 0) AS overdue_balance_eom,
    client_status, branch_id, office_id
FROM new_lending AS credit
JOIN book_month_ends ON month_end >= disb_date
LEFT JOIN bucketed_states AS state
    ON state.credit_hub_id = credit.credit_hub_id AND valid_from BETWEEN disb_date AND month_end AND month_end < end_day
ORDER BY valid_from DESC, loaded_at DESC, state_id DESC
