-- uses: roll_rate
SELECT
    *,
    credit_count / sum(credit_count) OVER origin AS credit_share,
    principal_balance / nullif(sum(principal_balance) OVER origin, 0) AS balance_share
FROM (
    SELECT
        month_end, previous_bucket, current_bucket,
        count(*) AS credit_count,
        coalesce(sum(principal_balance), 0) AS principal_balance
    FROM roll_rate
    GROUP BY ALL
)
WINDOW origin AS (PARTITION BY month_end, previous_bucket)
