WITH versions AS (
    SELECT credit_hub_id, NULL::TIMESTAMP AS changed_at, credit AS content FROM credits AS credit
    UNION ALL
    (
        SELECT DISTINCT ON (credit_hub_id, changed_at)
            credit_hub_id,
            changed_at,
            if(op = 'D', NULL, struct_pack(*COLUMNS(* EXCLUDE (change_id, op, changed_at))))
        FROM credit_changes
        WHERE op IN ('I', 'U', 'D')
        ORDER BY change_id DESC
    )
),
changes AS (
    SELECT *
    FROM versions
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY credit_hub_id ORDER BY changed_at NULLS FIRST)
),
spans AS (
    SELECT
        content,
        (count(content) OVER in_order)::INT AS version_no,
        changed_at AS effective_from,
        lead(changed_at) OVER in_order AS effective_to
    FROM changes
    WINDOW in_order AS (PARTITION BY credit_hub_id ORDER BY changed_at NULLS FIRST)
)
SELECT credit_hub_id, * EXCLUDE (credit_hub_id)
FROM (SELECT version_no, effective_from, effective_to, unnest(content) FROM spans WHERE content IS NOT NULL)
