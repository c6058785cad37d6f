-- uses: delinquency_episodes
SELECT
    date_trunc('month', this.start_date)::DATE AS start_month,
    product_id,
    count(*) AS episode_count,
    count(*) FILTER (this.end_date - this.start_date <= 30) AS ended_in_30,
    count(*) FILTER (this.end_date - this.start_date <= 90) AS ended_in_90,
    median(this.end_date - this.start_date) AS median_days,
    count(*) FILTER (this.outcome = 'cured') AS cured_count,
    count(*) FILTER (this.outcome = 'cured' AND later.start_date <= this.end_date + 90) AS relapsed_count,
    relapsed_count / nullif(cured_count, 0) AS relapse_rate
FROM delinquency_episodes AS this
JOIN credits USING (credit_hub_id)
LEFT JOIN delinquency_episodes AS later
    ON later.credit_hub_id = this.credit_hub_id AND later.episode_no = this.episode_no + 1
WHERE this.start_date BETWEEN '2025-07-01' AND '2026-06-30'
GROUP BY start_month, product_id
