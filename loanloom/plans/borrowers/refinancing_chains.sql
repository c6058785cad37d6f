-- uses: eligible_credits, readings
WITH RECURSIVE links AS (
    SELECT DISTINCT ON (this.credit_hub_id)
        this.credit_hub_id AS successor,
        earlier.credit_hub_id AS predecessor,
        earlier.disb_date AS issued,
        (
            SELECT last(overdue_days ORDER BY valid_from) > 0
            FROM readings
            WHERE credit_hub_id = earlier.credit_hub_id AND valid_from < earlier.close_date
        ) IS TRUE AS in_arrears
    FROM eligible_credits AS this
    JOIN eligible_credits AS earlier USING (customer_hub_id)
    WHERE earlier.close_date > earlier.disb_date AND this.disb_date - earlier.close_date BETWEEN 0 AND 7
    ORDER BY earlier.close_date DESC, earlier.credit_hub_id DESC
),
paths AS (
    SELECT credit_hub_id, credit_hub_id AS root_hub_id, 0 AS chain_depth, disb_date AS root_disb_date, 0 AS rollovers
    FROM eligible_credits
    UNION ALL
    SELECT credit_hub_id, predecessor, chain_depth + 1, issued, rollovers + in_arrears::INT
    FROM paths
    JOIN links ON successor = root_hub_id
)
SELECT DISTINCT ON (credit_hub_id)
    credit_hub_id, predecessor AS predecessor_hub_id, root_hub_id, chain_depth, root_disb_date,
    rollovers AS overdue_rollovers
FROM paths
LEFT JOIN links ON successor = credit_hub_id
ORDER BY chain_depth DESC
