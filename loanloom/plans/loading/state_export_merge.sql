-- uses: state_export_load
WITH deciding AS (
    SELECT DISTINCT ON (state_id) state_export_load.*
    FROM state_export_load
    JOIN state_export USING (line_id)
    WHERE line_status IN ('ok', 'empty')
    ORDER BY exported_at DESC, line_id DESC
)
SELECT DISTINCT * EXCLUDE (loaded_at), 'kept' AS merge_action
FROM credit_states
ANTI JOIN deciding USING (state_id)
UNION ALL
SELECT
    * EXCLUDE (line_id, line_status),
    if(state_id IN (SELECT state_id FROM credit_states), 'updated', 'inserted')
FROM deciding
WHERE line_status = 'ok'
