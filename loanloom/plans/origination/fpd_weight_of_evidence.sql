-- uses: first_payment_default, new_lending
WITH judged AS (
    SELECT
        new_lending.*,
        fpd,
        CASE WHEN disbursed_summ_lcy IS NOT NULL THEN
            ceil(10 * count(disbursed_summ_lcy) OVER (ORDER BY disbursed_summ_lcy) / count(disbursed_summ_lcy) OVER ())
        END::INT AS decile
    FROM first_payment_default
    JOIN new_lending USING (credit_id)
    WHERE first_pay_date <= '2026-06-15'
),
bins AS (
    SELECT
        feature_name,
        bin_value,
        count(*) FILTER (fpd = 'no') AS good_count,
        count(*) FILTER (fpd = 'yes') AS bad_count,
        (good_count + 0.5) / (sum(good_count) OVER feature + 0.5 * count(*) OVER feature) AS good_share,
        (bad_count + 0.5) / (sum(bad_count) OVER feature + 0.5 * count(*) OVER feature) AS bad_share
    FROM (
        SELECT
            fpd,
            unnest(['product_id', 'branch_id', 'approved_period', 'client_status', 'amount_decile']) AS feature_name,
            unnest([product_id::TEXT, branch_id::TEXT, approved_period::TEXT, client_status, decile::TEXT]) AS bin_value
        FROM judged
    )
    GROUP BY feature_name, bin_value
    WINDOW feature AS (PARTITION BY feature_name)
)
SELECT
    feature_name, bin_value, good_count, bad_count,
    ln(good_share / bad_share) AS weight_of_evidence,
    sum((good_share - bad_share) * weight_of_evidence) OVER (PARTITION BY feature_name) AS information_value
FROM bins
