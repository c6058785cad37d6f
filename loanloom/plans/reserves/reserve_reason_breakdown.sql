-- uses: period_reserves
SELECT
    month_end,
    reserve_type_id,
    nullif(array_to_string(regexp_extract_all(lower(split_part(reserve_reason, ':', 1)), '[^ \t\r\n]+'), ' '), '')
        AS reason,
    count(*) AS row_count,
    count(DISTINCT credit_hub_id) AS credit_count,
    sum(coalesce(reserve_summ_n, 0) + coalesce(percents_reserve_summn, 0)) AS reserve_total,
    reserve_total / nullif(sum(reserve_total) OVER (PARTITION BY month_end), 0) AS month_share
FROM period_reserves
GROUP BY month_end, reserve_type_id, reason
