-- uses: eligible_credits, readings
SELECT
    now.credit_hub_id,
    branch_id,
    CASE
        WHEN was.overdue_days > greatest(30, now.overdue_days)
            AND now.som_balance >= was.som_balance
            AND now.percents_som >= was.percents_som THEN 'reset'
        WHEN now.overdue_days > greatest(30, was.overdue_days + (now.valid_from - was.valid_from)) THEN 'jumped'
    END AS finding,
    was.valid_from AS previous_date,
    was.overdue_days AS previous_overdue_days,
    now.valid_from AS break_date,
    now.overdue_days,
    now.som_balance AS principal_balance
FROM readings AS now
ASOF JOIN readings AS was ON was.credit_hub_id = now.credit_hub_id AND now.valid_from > was.valid_from
JOIN eligible_credits AS credit ON credit.credit_hub_id = now.credit_hub_id
WHERE now.valid_from BETWEEN '2025-07-01' AND '2026-06-30' AND finding IS NOT NULL
