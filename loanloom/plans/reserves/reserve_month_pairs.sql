-- uses: eligible_credits, book_month_ends
WITH months AS (
    SELECT
        credit_hub_id,
        last_day(end_month) AS month_end,
        sum(coalesce(reserve_summ_n, 0) + coalesce(percents_reserve_summn, 0)) AS reserve,
        max(reserve_type_id) AS reserve_class
    FROM reserves
    GROUP BY ALL
)
SELECT
    calendar.month_end,
    branch_id,
    was.reserve AS opening,
    was.reserve_class AS previous_class,
    now.reserve AS closing,
    now.reserve_class AS current_class
FROM eligible_credits AS credit
JOIN book_month_ends AS calendar ON calendar.month_end >= '2025-07-01'
LEFT JOIN months AS was
    ON was.credit_hub_id = credit.credit_hub_id AND last_day(was.month_end + 1) = calendar.month_end
LEFT JOIN months AS now ON now.credit_hub_id = credit.credit_hub_id AND now.month_end = calendar.month_end
WHERE opening IS NOT NULL OR closing IS NOT NULL
