-- uses: state_export_load
SELECT
    file_name,
    line_status,
    count(*) AS line_count,
    min(line_id) AS first_line_id,
    coalesce(sum(som_balance), 0) AS balance_total
FROM state_export
JOIN state_export_load USING (line_id)
GROUP BY ALL
