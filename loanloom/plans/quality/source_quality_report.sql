WITH verdicts AS (
    SELECT 'credits' AS table_name, MAP {
        'missing_value': customer_hub_id IS NULL OR product_id IS NULL OR disb_date IS NULL
            OR disbursed_summ_lcy IS NULL,
        'bad_dates': close_date < disb_date,
        'no_states': credit_hub_id NOT IN (SELECT credit_hub_id FROM credit_states),
        'no_schedule': credit_hub_id NOT IN (SELECT hub_id FROM payment_schedule)
    } AS fails
    FROM credits
    UNION ALL
    SELECT 'credit_states', MAP {
        'missing_value': valid_from IS NULL OR som_balance IS NULL OR overdue_days IS NULL
            OR overdue_mainsumm_days IS NULL,
        'bad_dates': valid_to <= valid_from,
        'negative_value': least(som_balance, overdue_days, overdue_mainsumm_days) < 0,
        'unknown_credit': credit_hub_id NOT IN (SELECT credit_hub_id FROM credits),
        'repeated_row': row_number() OVER (PARTITION BY whole) > 1
    }
    FROM credit_states AS whole
    UNION ALL
    SELECT 'officer_history', MAP {
        'missing_value': user_hub_id IS NULL OR start_date IS NULL,
        'bad_dates': end_date < start_date,
        'unknown_user': user_hub_id IS NOT NULL AND user_hub_id NOT IN (SELECT hub_id FROM bank_users),
        'unknown_credit': hub_id NOT IN (SELECT credit_hub_id FROM credits),
        'repeated_row': row_number() OVER (PARTITION BY whole) > 1
    }
    FROM officer_history AS whole
    UNION ALL
    SELECT 'payment_schedule', MAP {
        'missing_value': pay_date IS NULL,
        'bad_dates': pay_date < (SELECT disb_date FROM credits WHERE credit_hub_id = hub_id),
        'unknown_credit': hub_id NOT IN (SELECT credit_hub_id FROM credits),
        'repeated_row': row_number() OVER (PARTITION BY whole) > 1
    }
    FROM payment_schedule AS whole
    UNION ALL
    SELECT 'reserves', MAP {
        'bad_dates': day(end_month + 1) != 1,
        'negative_value': least(reserve_summ_n, percents_reserve_summn) < 0,
        'unknown_credit': credit_hub_id IS NULL OR credit_hub_id NOT IN (SELECT credit_hub_id FROM credits),
        'repeated_row': row_number() OVER (PARTITION BY whole) > 1
    }
    FROM reserves AS whole
)
SELECT table_name, verdict.key AS check_name, count(*) AS checked_rows, count(*) FILTER (verdict.value) AS failed_rows
FROM (SELECT table_name, unnest(map_entries(fails)) AS verdict FROM verdicts)
GROUP BY ALL
