-- uses: eligible_credits, book_month_ends, active_book
-- uses: issued_credits, first_payment_default, loan_loss_reserves, roll_rate
WITH facts AS (
    SELECT DISTINCT month_end, branch_id FROM eligible_credits JOIN book_month_ends ON TRUE
    UNION ALL BY NAME
    SELECT last_day(disb_date) AS month_end, branch_id, disbursed_amount FROM issued_credits
    UNION ALL BY NAME
    SELECT month_end, branch_id, principal_balance AS owed, over_0, over_30, over_90 FROM active_book
    UNION ALL BY NAME
    SELECT last_day(disb_date) AS month_end, branch_id, fpd FROM first_payment_default
    UNION ALL BY NAME
    SELECT last_day(end_month) AS month_end, branch_id, reserve_principal, reserve_interest FROM loan_loss_reserves
    UNION ALL BY NAME
    SELECT month_end, branch_id, current_bucket FROM roll_rate WHERE previous_bucket = '0'
)
SELECT
    month_end,
    branch_id,
    coalesce(sum(disbursed_amount), 0) AS issued_amount,
    count(owed) AS credit_count,
    coalesce(sum(owed), 0) AS principal_balance,
    sum(over_0) / sum(owed) AS par1,
    sum(over_30) / sum(owed) AS par30,
    sum(over_90) / sum(owed) AS par90,
    avg((fpd = 'yes')::INT) AS fpd_rate,
    coalesce(sum(reserve_principal), 0) + coalesce(sum(reserve_interest), 0) AS reserve_total,
    avg((current_bucket != '0')::INT) AS roll_in_rate
FROM facts
WHERE month_end >= '2025-07-01'
GROUP BY ALL
