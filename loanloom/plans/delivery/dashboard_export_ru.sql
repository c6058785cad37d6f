-- uses: issued_credits, portfolio_snapshots, loan_loss_reserves, first_payment_default, vintage, roll_rate
-- uses: russian_labels
SELECT mart, column_name, russian AS label, count(*) AS row_count
FROM (
    SELECT 'issued_credits' AS mart, 'client_status' AS column_name, client_status AS english FROM issued_credits
    UNION ALL SELECT 'issued_credits', 'closed_same_day', closed_same_day FROM issued_credits
    UNION ALL SELECT 'portfolio_snapshots', 'client_status', client_status FROM portfolio_snapshots
    UNION ALL SELECT 'portfolio_snapshots', 'repayment_flag', repayment_flag FROM portfolio_snapshots
    UNION ALL SELECT 'portfolio_snapshots', 'officer_type', officer_type FROM portfolio_snapshots
    UNION ALL SELECT 'loan_loss_reserves', 'client_status', client_status FROM loan_loss_reserves
    UNION ALL SELECT 'loan_loss_reserves', 'reserve_category', reserve_category FROM loan_loss_reserves
    UNION ALL SELECT 'first_payment_default', 'client_status', client_status FROM first_payment_default
    UNION ALL SELECT 'first_payment_default', 'fpd', fpd FROM first_payment_default
    UNION ALL SELECT 'vintage', 'client_status', client_status FROM vintage
    UNION ALL SELECT 'roll_rate', 'client_status', client_status FROM roll_rate
)
LEFT JOIN russian_labels USING (english)
GROUP BY ALL
