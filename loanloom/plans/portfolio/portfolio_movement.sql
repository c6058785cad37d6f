-- uses: credit_month_pairs
SELECT
    month_end,
    branch_id,
    coalesce(sum(opening), 0) AS opening_balance,
    sum(if(opening IS NULL AND last_day(disb_date) = month_end, closing, 0)) AS new_lending,
    sum(if(opening IS NULL AND last_day(disb_date) IS DISTINCT FROM month_end, closing, 0)) AS other_entries,
    sum(greatest(closing - opening, 0)) AS increases,
    sum(greatest(opening - closing, 0)) AS repayments,
    sum(if(closing IS NULL, opening, 0)) AS exits,
    coalesce(sum(closing), 0) AS closing_balance
FROM credit_month_pairs
GROUP BY ALL
