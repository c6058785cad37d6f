-- uses: cohort_months
WITH RECURSIVE hazards AS (
    SELECT
        client_status,
        mob,
        sum(newly_bad_count) / nullif(sum(credit_count - bad_count + newly_bad_count), 0) AS hazard
    FROM cohort_months
    GROUP BY ALL
),
triangle AS (
    SELECT disb_month, client_status, mob, TRUE AS observed, bad_count / credit_count AS bad_share
    FROM cohort_months
    UNION ALL
    SELECT disb_month, was.client_status, was.mob + 1, FALSE, bad_share + (1 - bad_share) * coalesce(hazard, 0)
    FROM triangle AS was
    LEFT JOIN hazards ON hazards.client_status = was.client_status AND hazards.mob = was.mob + 1
    WHERE was.mob BETWEEN date_diff('month', disb_month, DATE '2026-06-01') AND 10
)
SELECT * FROM triangle
