-- uses: two_year_book
WITH moves AS (
    SELECT
        last_day(was.month_end + 1) AS month_end, was.product_id, was.bucket AS opening_bucket,
        coalesce(now.bucket, 'exit') AS goal
    FROM two_year_book AS was
    LEFT JOIN two_year_book AS now
        ON now.credit_hub_id = was.credit_hub_id AND now.month_end = last_day(was.month_end + 1)
),
guesses AS (
    SELECT
        *,
        (
            SELECT avg((goal = forecast_state)::INT)
            FROM moves
            WHERE product_id = this.product_id AND opening_bucket = this.opening_bucket
                AND date_diff('month', month_end, this.month_end) BETWEEN 1 AND 12
        ) AS chance
    FROM (SELECT *, unnest(['0', '1-30', '31-60', '61-90', '90+', 'exit']) AS forecast_state FROM moves) AS this
    WHERE month_end BETWEEN '2025-07-01' AND '2026-06-30'
)
SELECT
    month_end, product_id, forecast_state,
    sum(coalesce(chance, (forecast_state = opening_bucket)::INT)) AS expected_credits,
    count(*) FILTER (goal = forecast_state) AS actual_credits,
    actual_credits - expected_credits AS forecast_error
FROM guesses
GROUP BY month_end, product_id, forecast_state
