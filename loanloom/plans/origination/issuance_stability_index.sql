-- uses: eligible_credits, new_lending
WITH features AS (
    SELECT
        disb_month AS own_month,
        unnest(['product_id', 'branch_id', 'approved_period', 'client_status']) AS feature_name,
        unnest([product_id::TEXT, branch_id::TEXT, approved_period::TEXT, client_status]) AS bin_value
    FROM eligible_credits
),
bins AS (
    SELECT
        disb_month,
        feature_name,
        count(*) FILTER (own_month = disb_month) AS in_month,
        count(*) FILTER (own_month != disb_month) AS in_baseline,
        (in_month + 0.5) / (sum(in_month) OVER feature + 0.5 * count(*) OVER feature) AS month_share,
        (in_baseline + 0.5) / (sum(in_baseline) OVER feature + 0.5 * count(*) OVER feature) AS baseline_share
    FROM (SELECT DISTINCT disb_month FROM new_lending)
    JOIN features ON own_month = disb_month OR own_month BETWEEN '2024-07-01' AND '2025-06-01'
    GROUP BY disb_month, feature_name, bin_value
    WINDOW feature AS (PARTITION BY disb_month, feature_name)
)
SELECT
    disb_month,
    feature_name,
    sum(in_month)::BIGINT AS credit_count,
    sum(in_baseline)::BIGINT AS baseline_count,
    count(*) AS bin_count,
    sum((month_share - baseline_share) * ln(month_share / baseline_share)) AS stability_index
FROM bins
GROUP BY ALL
