-- uses: issued_credits, first_payment_default
WITH officers AS (
    SELECT
        issued_credits.branch_id,
        nullif(array_to_string(regexp_extract_all(lower(officer_fullname), '[^ \t\r\n]+'), ' '), '') AS officer_key,
        count(*) AS credit_count,
        count(*) FILTER (closed_same_day = 'yes') AS same_day_count,
        count(fpd) AS scheduled_count,
        count(*) FILTER (fpd = 'yes') AS fpd_count
    FROM issued_credits
    LEFT JOIN first_payment_default USING (credit_id)
    GROUP BY ALL
)
SELECT
    *,
    fpd_count / nullif(scheduled_count, 0) AS fpd_rate,
    sum(fpd_count) OVER peers / nullif(sum(scheduled_count) OVER peers, 0) AS peer_fpd_rate,
    (fpd_count >= 3 AND fpd_count * sum(scheduled_count) OVER peers > 2 * scheduled_count * sum(fpd_count) OVER peers)
        IS TRUE AS fpd_flag,
    (
        same_day_count >= 3
        AND same_day_count * sum(credit_count) OVER peers > 2 * credit_count * sum(same_day_count) OVER peers
    ) IS TRUE AS same_day_flag
FROM officers
WINDOW peers AS (
    PARTITION BY branch_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
