-- uses: loan_loss_reserves
SELECT *, reserve_total / nullif(sum(reserve_total) OVER (PARTITION BY month_end, branch_id), 0) AS category_share
FROM (
    SELECT
        last_day(end_month) AS month_end, branch_id, reserve_category,
        count(*) AS row_count,
        count(DISTINCT credit_id) AS credit_count,
        coalesce(sum(reserve_principal), 0) AS reserve_principal,
        coalesce(sum(reserve_interest), 0) AS reserve_interest,
        sum(coalesce(reserve_principal, 0) + coalesce(reserve_interest, 0)) AS reserve_total
    FROM loan_loss_reserves
    GROUP BY ALL
)
