SELECT
    *,
    coalesce(valid_from, '-infinity'::DATE) AS first_day,
    coalesce(valid_to, 'infinity'::DATE) AS end_day,
    if(
        overdue_mainsumm_days BETWEEN 0 AND 90,
        ['0', '1-30', '31-60', '61-90'][1 + ceil(overdue_mainsumm_days / 30)::INT],
        '90+'
    ) AS bucket
FROM credit_states
