-- uses: assignments
WITH pieces AS (
    SELECT hub_id, day, lead(day) OVER (PARTITION BY hub_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT hub_id, unnest([start_date, last_date + 1]) AS day FROM assignments)
    WHERE day IS NOT NULL
),
in_charge AS (
    SELECT DISTINCT ON (hub_id, day) pieces.*, user_hub_id, officer_type
    FROM pieces
    JOIN assignments USING (hub_id)
    WHERE day BETWEEN start_date AND last_date AND isfinite(day)
    ORDER BY start_date DESC, user_hub_id NULLS LAST, officer_type_id NULLS LAST
),
marked AS (
    SELECT
        *,
        day IS DISTINCT FROM lag(next_day) OVER (PARTITION BY hub_id, user_hub_id, officer_type ORDER BY day)
            AS starts_run
    FROM in_charge
)
SELECT
    hub_id AS credit_hub_id,
    min(day) AS start_date,
    nullif(max(next_day), 'infinity'::DATE) - 1 AS end_date,
    user_hub_id,
    officer_type
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY hub_id ORDER BY day) AS run FROM marked)
GROUP BY hub_id, run, user_hub_id, officer_type
