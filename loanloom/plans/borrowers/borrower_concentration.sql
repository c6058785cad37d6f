-- uses: active_book
WITH borrowers AS (
    SELECT
        month_end,
        sum(principal_balance) AS balance,
        count(*) OVER (PARTITION BY month_end) AS n,
        sum(balance) OVER (PARTITION BY month_end) AS book,
        row_number() OVER (PARTITION BY month_end ORDER BY balance, customer_hub_id) AS place,
        sum(balance) OVER (PARTITION BY month_end ORDER BY balance DESC, customer_hub_id DESC) AS with_larger
    FROM active_book
    WHERE customer_hub_id IS NOT NULL
    GROUP BY month_end, customer_hub_id
)
SELECT
    month_end,
    n AS borrower_count,
    book AS principal_balance,
    sum((balance / book) ** 2) AS hhi,
    sum((2 * place - n - 1) * balance) / (n * book) AS gini,
    sum(balance) FILTER (place > n - ceil(n / 100)) / book AS top_percent_share,
    min(n - place + 1) FILTER (2 * with_larger >= book) AS borrowers_for_half
FROM borrowers
GROUP BY month_end, n, book
