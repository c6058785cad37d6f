-- uses: reserve_month_pairs
SELECT
    month_end, previous_class, current_class,
    count(*) AS credit_count,
    credit_count / sum(credit_count) OVER (PARTITION BY month_end, previous_class) AS credit_share
FROM reserve_month_pairs
WHERE previous_class IS NOT NULL
GROUP BY month_end, previous_class, current_class
