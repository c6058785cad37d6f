SELECT
    history.*,
    coalesce(end_date, 'infinity'::DATE) AS last_date,
    CASE officer_type_id WHEN 5 THEN 'lawyer' WHEN 6 THEN 'collector' ELSE 'specialist' END AS officer_type,
    fullname AS officer_name
FROM officer_history AS history
LEFT JOIN bank_users ON bank_users.hub_id = user_hub_id
