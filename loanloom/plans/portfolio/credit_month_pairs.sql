-- uses: eligible_credits, book_month_ends, active_book
SELECT
    credit.*,
    calendar.month_end,
    was.principal_balance AS opening,
    was.bucket AS opening_bucket,
    now.principal_balance AS closing,
    now.bucket AS closing_bucket
FROM eligible_credits AS credit
JOIN book_month_ends AS calendar ON calendar.month_end >= '2025-07-01'
LEFT JOIN active_book AS was
    ON was.credit_hub_id = credit.credit_hub_id AND last_day(was.month_end + 1) = calendar.month_end
LEFT JOIN active_book AS now ON now.credit_hub_id = credit.credit_hub_id AND now.month_end = calendar.month_end
WHERE opening IS NOT NULL OR closing IS NOT NULL
