-- uses: first_payment_default, vintage
SELECT
    product_id,
    fpd,
    count(DISTINCT credit_id) AS credit_count,
    count(DISTINCT credit_id) FILTER (overdue_days_eom > 90) AS bad_count,
    bad_count / credit_count AS bad_rate,
    bad_count / nullif(sum(bad_count) OVER (PARTITION BY product_id), 0) AS share_of_bad,
    coalesce(sum(overdue_balance_eom) FILTER (mob = 6), 0) AS overdue_balance_mob6
FROM first_payment_default
JOIN vintage USING (credit_id, product_id, disb_date)
WHERE disb_date <= '2025-12-31' AND mob <= 6
GROUP BY product_id, fpd
