-- uses: bucketed_states
WITH expected AS (
    SELECT
        credit_hub_id,
        disb_date + unnest(range(least(close_date, DATE '2026-07-01') - disb_date))::INT AS day
    FROM credits
),
missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY credit_hub_id ORDER BY day)::INT AS run
    FROM expected
    ANTI JOIN bucketed_states AS state
        ON state.credit_hub_id = expected.credit_hub_id AND first_day <= day AND day < end_day
)
SELECT
    credit_hub_id,
    min(day) AS gap_start,
    max(day) AS gap_end,
    count(*)::INT AS gap_days,
    (count(*) FILTER (day = last_day(day)))::INT AS month_ends_missed
FROM missed
GROUP BY credit_hub_id, run
