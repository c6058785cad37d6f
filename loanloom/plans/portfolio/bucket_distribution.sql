-- uses: book_month_ends, active_book
SELECT
    * EXCLUDE (unknown_days_count),
    principal_balance / nullif(sum(principal_balance) OVER (PARTITION BY month_end), 0) AS balance_share,
    unknown_days_count
FROM (
    SELECT
        month_end,
        bucket,
        count(credit_hub_id) AS credit_count,
        coalesce(sum(principal_balance), 0) AS principal_balance,
        count(credit_hub_id) FILTER ((overdue_mainsumm_days >= 0) IS NOT TRUE) AS unknown_days_count
    FROM (SELECT month_end, unnest(['0', '1-30', '31-60', '61-90', '90+']) AS bucket FROM book_month_ends)
    LEFT JOIN active_book USING (month_end, bucket)
    GROUP BY ALL
)
