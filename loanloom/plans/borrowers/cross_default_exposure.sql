-- uses: active_book
WITH marked AS (
    SELECT
        *,
        over_30 = 0 AND customer_hub_id IN (
            SELECT customer_hub_id FROM active_book AS other WHERE other.month_end = this.month_end AND over_30 > 0
        ) AS linked
    FROM active_book AS this
)
SELECT
    month_end,
    branch_id,
    sum(principal_balance) AS principal_balance,
    sum(over_30) AS par30_balance,
    count(*) FILTER (linked) AS linked_count,
    sum(if(linked, principal_balance, 0)) AS linked_balance,
    sum(if(linked, principal_balance, over_30)) / sum(principal_balance) AS borrower_par30
FROM marked
GROUP BY ALL
