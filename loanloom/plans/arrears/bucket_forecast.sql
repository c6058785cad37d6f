-- uses: active_book, bucket_chances
WITH RECURSIVE forecast AS (
    SELECT product_id, 0 AS months_ahead, bucket AS origin, count(*)::DOUBLE AS credits
    FROM active_book
    WHERE month_end = '2026-06-30'
    GROUP BY ALL
    UNION ALL
    SELECT product_id, months_ahead + 1, goal, sum(credits * chance)
    FROM forecast
    JOIN bucket_chances USING (product_id, origin)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT product_id, months_ahead, origin AS forecast_state, coalesce(credits, 0) AS expected_credits
FROM (SELECT DISTINCT product_id, months_ahead FROM forecast WHERE months_ahead > 0)
JOIN (SELECT DISTINCT product_id, origin FROM bucket_chances) USING (product_id)
LEFT JOIN forecast USING (product_id, months_ahead, origin)
