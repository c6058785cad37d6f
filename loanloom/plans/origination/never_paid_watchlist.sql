-- uses: active_book, assignments
SELECT DISTINCT ON (credit_hub_id)
    credit_hub_id, customer_id, branch_id, principal_balance, overdue_days,
    (SELECT min(pay_date) FROM payment_schedule WHERE hub_id = credit_hub_id) AS first_pay_date,
    (SELECT count(DISTINCT pay_date) FROM payment_schedule WHERE hub_id = credit_hub_id AND pay_date <= month_end)
        AS instalments_due,
    officer_fullname AS issued_by, officer_name, officer_type
FROM active_book
LEFT JOIN assignments ON hub_id = credit_hub_id AND month_end BETWEEN start_date AND last_date
WHERE month_end = '2026-06-30' AND overdue_days > 0 AND principal_balance = disbursed_summ_lcy
ORDER BY start_date DESC, user_hub_id NULLS LAST, officer_type_id NULLS LAST
