-- uses: first_payment_default, dated_states
SELECT
    flagged.credit_id, flagged.branch_id, first_pay_date,
    min(valid_from) AS first_overdue_date,
    min(loaded_at)::DATE AS known_on
FROM first_payment_default AS flagged
JOIN credits USING (credit_id)
JOIN dated_states USING (credit_hub_id)
WHERE overdue_days > 0 AND valid_from - first_pay_date BETWEEN 1 AND 15
GROUP BY ALL
