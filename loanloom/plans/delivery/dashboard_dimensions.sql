-- uses: issued_credits, portfolio_snapshots, loan_loss_reserves, first_payment_default, vintage, roll_rate
WITH mart_rows AS (
    SELECT 1 AS mart, disb_date AS dated, * FROM issued_credits
    UNION ALL BY NAME SELECT 2 AS mart, snapshot_date AS dated, * FROM portfolio_snapshots
    UNION ALL BY NAME SELECT 3 AS mart, end_month AS dated, * FROM loan_loss_reserves
    UNION ALL BY NAME SELECT 4 AS mart, disb_date AS dated, * FROM first_payment_default
    UNION ALL BY NAME SELECT 5 AS mart, month_end AS dated, * FROM vintage
    UNION ALL BY NAME SELECT 6 AS mart, month_end AS dated, * FROM roll_rate
),
uses(dimension, member_id, parent_id, mart) AS (
    SELECT 'credit', credit_id, customer_id, mart FROM mart_rows
    UNION ALL SELECT 'customer', customer_id, NULL, mart FROM mart_rows WHERE mart != 6
    UNION ALL SELECT 'product', product_id, NULL, mart FROM mart_rows
    UNION ALL SELECT 'branch', branch_id, NULL, mart FROM mart_rows
    UNION ALL SELECT 'office', office_id, branch_id, mart FROM mart_rows
    UNION ALL SELECT 'day', strftime(dated, '%Y%m%d')::BIGINT, NULL, mart FROM mart_rows
    UNION ALL SELECT 'day', strftime(DATE '2025-07-01' + n::INT, '%Y%m%d')::BIGINT, NULL, NULL FROM range(365) AS days(n)
)
SELECT
    dimension,
    member_id,
    first(parent_id ORDER BY parent_id IS NULL, with_parent DESC, parent_id) AS parent_id,
    count(DISTINCT parent_id) AS parent_count,
    count(DISTINCT mart)::INT AS mart_count,
    count(mart) AS row_count
FROM (SELECT *, count(*) OVER (PARTITION BY dimension, member_id, parent_id) AS with_parent FROM uses)
GROUP BY dimension, member_id
