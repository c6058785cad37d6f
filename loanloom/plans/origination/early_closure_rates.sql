-- uses: eligible_credits
SELECT
    date_trunc('month', close_date)::DATE AS close_month,
    product_id,
    CASE
        WHEN close_date = disb_date THEN 'same_day'
        WHEN (disb_date < close_date AND approved_period BETWEEN 1 AND 600) IS NOT TRUE THEN 'invalid'
        WHEN close_date + 30 < disb_date + to_months(approved_period) THEN 'early'
        WHEN close_date - 30 > disb_date + to_months(approved_period) THEN 'late'
        ELSE 'on_time'
    END AS closure_type,
    count(*) AS credit_count,
    coalesce(sum(disbursed_summ_lcy), 0) AS disbursed_amount,
    credit_count / sum(credit_count) OVER (PARTITION BY close_month, product_id) AS closure_share
FROM eligible_credits
WHERE close_date BETWEEN '2025-07-01' AND '2026-06-30'
GROUP BY close_month, product_id, closure_type
