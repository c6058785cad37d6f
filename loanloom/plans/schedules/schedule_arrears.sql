-- uses: active_book
SELECT
    credit_hub_id, month_end, principal_balance, overdue_days,
    coalesce(sum(main_summ) FILTER (pay_date > month_end), 0) AS scheduled_balance,
    greatest(principal_balance - scheduled_balance, 0) AS arrears,
    greatest(scheduled_balance - principal_balance, 0) AS paid_ahead,
    min(pay_date) FILTER (pay_date > month_end) AS next_pay_date
FROM active_book
JOIN (SELECT DISTINCT * FROM payment_schedule WHERE pay_date IS NOT NULL) ON hub_id = credit_hub_id
GROUP BY credit_hub_id, month_end, principal_balance, overdue_days
