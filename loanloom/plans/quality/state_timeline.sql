-- uses: bucketed_states
WITH pieces AS (
    SELECT credit_hub_id, day, lead(day) OVER (PARTITION BY credit_hub_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT credit_hub_id, unnest([first_day, end_day]) AS day FROM bucketed_states)
),
in_force AS (
    SELECT DISTINCT ON (credit_hub_id, day) pieces.*, som_balance, overdue_days, overdue_mainsumm_days
    FROM pieces
    JOIN bucketed_states USING (credit_hub_id)
    WHERE first_day <= day AND day < end_day
    ORDER BY first_day DESC, loaded_at DESC, state_id DESC
),
marked AS (
    SELECT
        *,
        day IS DISTINCT FROM lag(next_day) OVER (
            PARTITION BY credit_hub_id, som_balance, overdue_days, overdue_mainsumm_days ORDER BY day
        ) AS starts_run
    FROM in_force
)
SELECT
    credit_hub_id,
    nullif(min(day), '-infinity'::DATE) AS valid_from,
    nullif(max(next_day), 'infinity'::DATE) AS valid_to,
    som_balance, overdue_days, overdue_mainsumm_days
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY credit_hub_id ORDER BY day) AS run FROM marked)
GROUP BY credit_hub_id, run, som_balance, overdue_days, overdue_mainsumm_days
