-- uses: changed_credits
SELECT
    disb_date, branch_id, client_status,
    count(*) AS credit_count,
    coalesce(sum(disbursed_summ_lcy), 0) AS disbursed_amount
FROM changed_credits
WHERE disb_date IS NOT NULL
GROUP BY ALL
