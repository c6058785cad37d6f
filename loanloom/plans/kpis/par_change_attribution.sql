-- uses: active_book
WITH products AS (
    SELECT
        month_end,
        product_id,
        sum(principal_balance) / sum(sum(principal_balance)) OVER (PARTITION BY month_end) AS weight,
        sum(over_30) / sum(principal_balance) AS par
    FROM active_book
    GROUP BY month_end, product_id
)
SELECT
    month_end,
    product_id,
    coalesce(now.weight, 0) AS portfolio_share,
    now.par AS par30,
    coalesce((now.weight - was.weight) * (now.par + was.par) / 2, now.weight * now.par, -was.weight * was.par)
        AS mix_effect,
    coalesce(now.weight * now.par, 0) - coalesce(was.weight * was.par, 0) - mix_effect AS quality_effect
FROM products AS now
FULL JOIN (SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM products) AS was USING (month_end, product_id)
WHERE month_end BETWEEN '2025-07-01' AND '2026-06-30'
