-- uses: issued_credits, portfolio_snapshots, loan_loss_reserves, first_payment_default, vintage, roll_rate
SELECT
    mart,
    date_trunc('month', dated)::DATE AS report_month,
    count(*) AS row_count,
    count(DISTINCT credit_id) AS credit_count,
    coalesce(sum(amount), 0) AS control_total
FROM (
    SELECT 'issued_credits' AS mart, credit_id, disb_date AS dated, disbursed_amount AS amount FROM issued_credits
    UNION ALL SELECT 'portfolio_snapshots', credit_id, snapshot_date, principal_balance FROM portfolio_snapshots
    UNION ALL SELECT 'loan_loss_reserves', credit_id, end_month, reserve_principal FROM loan_loss_reserves
    UNION ALL SELECT 'first_payment_default', credit_id, disb_date, (fpd = 'yes')::INT FROM first_payment_default
    UNION ALL SELECT 'vintage', credit_id, month_end, principal_balance_eom FROM vintage
    UNION ALL SELECT 'roll_rate', credit_id, month_end, principal_balance FROM roll_rate
)
GROUP BY ALL
