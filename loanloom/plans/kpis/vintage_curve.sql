-- uses: vintage
SELECT
    disb_month, mob, credit_count, lent AS disbursed_amount, principal_balance, overdue_balance,
    overdue_balance / nullif(lent, 0) AS overdue_rate,
    over_30 / nullif(lent, 0) AS overdue30_rate,
    over_90 / nullif(lent, 0) AS overdue90_rate
FROM (
    SELECT
        disb_month,
        mob,
        count(*) AS credit_count,
        coalesce(sum(disbursed_amount), 0) AS lent,
        coalesce(sum(principal_balance_eom), 0) AS principal_balance,
        coalesce(sum(overdue_balance_eom), 0) AS overdue_balance,
        coalesce(sum(overdue_balance_eom) FILTER (overdue_days_eom > 30), 0) AS over_30,
        coalesce(sum(overdue_balance_eom) FILTER (overdue_days_eom > 90), 0) AS over_90
    FROM vintage
    GROUP BY ALL
)
