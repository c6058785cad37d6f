-- uses: credit_month_pairs
SELECT
    month_end,
    product_id,
    coalesce(opening_bucket, 'entry') AS from_state,
    coalesce(closing_bucket, if(close_date <= month_end, 'closed', 'missing')) AS to_state,
    count(*) AS credit_count,
    coalesce(sum(opening), 0) AS opening_balance,
    coalesce(sum(closing), 0) AS closing_balance
FROM credit_month_pairs
GROUP BY ALL
