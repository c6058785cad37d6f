-- uses: active_book, assignments
WITH assigned AS (
    SELECT DISTINCT ON (credit_hub_id, month_end)
        month_end, officer_type, user_hub_id, officer_name, principal_balance AS owed, over_30
    FROM active_book
    JOIN assignments ON hub_id = credit_hub_id AND month_end BETWEEN start_date AND last_date
    ORDER BY start_date DESC, user_hub_id NULLS LAST, officer_type_id NULLS LAST
)
SELECT
    month_end, officer_type, user_hub_id, officer_name,
    count(*) AS credit_count,
    sum(owed) AS principal_balance,
    sum(over_30) AS par30_balance,
    par30_balance / principal_balance AS par30,
    rank() OVER (PARTITION BY month_end, officer_type ORDER BY par30_balance DESC)::INT AS risk_rank
FROM assigned
WHERE user_hub_id IS NOT NULL
GROUP BY month_end, officer_type, user_hub_id, officer_name
