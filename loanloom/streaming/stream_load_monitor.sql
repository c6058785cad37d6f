SELECT
    load_date,
    count(*) AS row_count,
    count(DISTINCT state_id) AS state_count,
    count(DISTINCT state_id) FILTER (load_date - valid_from > 3) AS late_count,
    count(DISTINCT state_id) FILTER (valid_from < date_trunc('month', load_date) - to_months(1)) AS backdated_count,
    max(load_date - valid_from)::INT AS max_lag_days
FROM (SELECT *, loaded_at::DATE AS load_date FROM credit_states)
GROUP BY ALL
