-- uses: eligible_credits
SELECT
    customer_id, reserves.credit_id, product_id, disb_date, reserve_type_name,
    if(reserve_type_id BETWEEN 4 AND 6, 'classified', 'unclassified') AS reserve_category,
    reserve_summ_n AS reserve_principal, percents_reserve_summn AS reserve_interest,
    reserve_reason, end_month, client_status, branch_id, office_id
FROM reserves
JOIN eligible_credits USING (credit_hub_id)
WHERE end_month BETWEEN '2025-07-01' AND '2026-06-30'
