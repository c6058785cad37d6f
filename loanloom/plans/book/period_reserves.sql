-- uses: eligible_credits
SELECT reserves.*, last_day(end_month) AS month_end, branch_id
FROM reserves
JOIN eligible_credits USING (credit_hub_id)
WHERE end_month BETWEEN '2025-07-01' AND '2026-06-30'
