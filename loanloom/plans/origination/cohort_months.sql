-- uses: vintage
SELECT
    disb_month, client_status, mob,
    count(*) AS credit_count,
    count(*) FILTER (first_bad <= mob) AS bad_count,
    count(*) FILTER (first_bad = mob) AS newly_bad_count
FROM (SELECT *, min(mob) FILTER (overdue_days_eom > 30) OVER (PARTITION BY credit_id) AS first_bad FROM vintage)
GROUP BY ALL
