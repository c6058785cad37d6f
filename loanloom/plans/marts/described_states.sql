-- uses: eligible_credits, dated_states, assignments
SELECT DISTINCT ON (state_id)
    state_id, loaded_at, customer_id, credit.credit_id, product_id, valid_from AS snapshot_date,
    som_balance AS principal_balance, percents_som AS interest_balance, overdue_days, client_status,
    coalesce(if(overdue_days > 0, ['no', 'yes'][1 + (som_balance != disbursed_summ_lcy)::INT], NULL), 'none')
        AS repayment_flag,
    officer_name, officer_type, branch_id, office_id
FROM eligible_credits AS credit
JOIN dated_states USING (credit_hub_id)
LEFT JOIN assignments ON hub_id = credit_hub_id AND valid_from BETWEEN start_date AND last_date
WHERE valid_from BETWEEN '2025-07-01' AND '2026-06-30'
ORDER BY start_date DESC, user_hub_id NULLS LAST, officer_type_id NULLS LAST
