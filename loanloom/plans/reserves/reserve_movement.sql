-- uses: reserve_month_pairs
SELECT
    month_end,
    branch_id,
    coalesce(sum(opening), 0) AS opening_reserve,
    sum(if(opening IS NULL, closing, 0)) AS new_reserves,
    sum(greatest(closing - opening, 0)) AS charges,
    sum(greatest(opening - closing, 0)) AS releases,
    sum(if(closing IS NULL, opening, 0)) AS exits,
    coalesce(sum(closing), 0) AS closing_reserve
FROM reserve_month_pairs
GROUP BY ALL
