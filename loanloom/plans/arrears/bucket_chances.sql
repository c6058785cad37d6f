-- uses: bucket_flows_with_exits, eligible_credits
WITH moves AS (
    SELECT
        product_id,
        from_state AS origin,
        if(to_state IN ('closed', 'missing'), 'exit', to_state) AS goal,
        sum(credit_count) / sum(sum(credit_count)) OVER (PARTITION BY product_id, origin) AS chance
    FROM bucket_flows_with_exits
    GROUP BY product_id, origin, goal
)
SELECT product_id, origin, coalesce(goal, origin) AS goal, coalesce(chance, 1) AS chance
FROM (
    SELECT DISTINCT product_id, unnest(['0', '1-30', '31-60', '61-90', '90+', 'exit']) AS origin FROM eligible_credits
)
LEFT JOIN moves USING (product_id, origin)
