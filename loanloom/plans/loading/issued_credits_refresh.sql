-- uses: eligible_credits, changed_credits
WITH versions AS (
    SELECT
        side, credit_hub_id, client_status, disbursed_summ_lcy,
        row(
            customer_id, credit_id, product_id, disbursed_summ_lcy, approved_period, disb_date,
            (close_date = disb_date) IS TRUE, client_status, officer_fullname, branch_id, office_id
        ) AS mart_row
    FROM (SELECT 'old' AS side, * FROM eligible_credits UNION ALL BY NAME SELECT 'new' AS side, * FROM changed_credits)
    WHERE disb_date BETWEEN '2025-07-01' AND '2026-06-30'
)
SELECT
    credit_hub_id,
    CASE WHEN was.side IS NULL THEN 'insert' WHEN now.side IS NULL THEN 'delete' ELSE 'update' END AS refresh_action,
    was.client_status AS old_status,
    now.client_status AS new_status,
    was.disbursed_summ_lcy AS old_amount,
    now.disbursed_summ_lcy AS new_amount,
    credit_hub_id IN (SELECT credit_hub_id FROM credit_changes WHERE op IN ('I', 'U', 'D')) AS directly_changed
FROM (SELECT * FROM versions WHERE side = 'old') AS was
FULL JOIN (SELECT * FROM versions WHERE side = 'new') AS now USING (credit_hub_id)
WHERE was.mart_row IS DISTINCT FROM now.mart_row
