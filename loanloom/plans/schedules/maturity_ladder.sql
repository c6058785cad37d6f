-- uses: active_book
SELECT
    bucket,
    date_trunc('month', pay_date)::DATE AS due_month,
    count(DISTINCT credit_hub_id) AS credit_count,
    coalesce(sum(main_summ), 0) AS principal_due,
    coalesce(sum(percents_summ), 0) AS interest_due,
    sum(principal_due) OVER (PARTITION BY bucket ORDER BY due_month) AS cumulative_principal
FROM active_book
JOIN (SELECT DISTINCT * FROM payment_schedule) ON hub_id = credit_hub_id AND pay_date > month_end
WHERE month_end = '2026-06-30'
GROUP BY bucket, due_month
