WITH deciding AS (
    SELECT DISTINCT ON (credit_hub_id) *
    FROM credit_changes
    WHERE op IN ('I', 'U', 'D')
    ORDER BY changed_at DESC, change_id DESC
)
SELECT * FROM credits ANTI JOIN deciding USING (credit_hub_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at), change_id AS last_change_id FROM deciding WHERE op != 'D'
