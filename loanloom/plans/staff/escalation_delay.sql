-- uses: delinquency_episodes, officer_timeline
WITH episodes AS (
    SELECT
        *,
        (
            SELECT min(greatest(tenure.start_date, episode.start_date))
            FROM officer_timeline AS tenure
            WHERE tenure.credit_hub_id = episode.credit_hub_id
                AND officer_type != 'specialist'
                AND greatest(tenure.start_date, episode.start_date)
                    <= least(tenure.end_date, episode.end_date - 1, 'infinity'::DATE)
        ) - start_date AS delay
    FROM delinquency_episodes AS episode
    WHERE start_date BETWEEN '2025-07-01' AND '2026-06-30' AND peak_overdue_days > 30
)
SELECT
    date_trunc('month', start_date)::DATE AS start_month,
    branch_id,
    count(*) AS episode_count,
    count(delay) AS escalated_count,
    avg(delay) AS mean_delay_days,
    max(delay)::INT AS max_delay_days,
    coalesce(sum(opening_balance) FILTER (delay IS NULL), 0) AS unescalated_balance
FROM episodes
JOIN credits USING (credit_hub_id)
GROUP BY ALL
