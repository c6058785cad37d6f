-- uses: eligible_credits
SELECT * FROM eligible_credits WHERE disb_date BETWEEN '2025-07-01' AND '2026-06-30'
