-- uses: eligible_credits
WITH RECURSIVE links AS (
    SELECT this.credit_hub_id AS member, other.credit_hub_id AS neighbour
    FROM eligible_credits AS this
    JOIN eligible_credits AS other
        ON other.customer_hub_id = this.customer_hub_id OR other.customer_id = this.customer_id
),
reached AS (
    SELECT credit_hub_id, credit_hub_id AS member FROM eligible_credits
    UNION
    SELECT credit_hub_id, neighbour FROM reached JOIN links USING (member)
)
SELECT
    credit_hub_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    client_status,
    if(row_number() OVER (PARTITION BY group_id ORDER BY disb_date NULLS LAST, credit_hub_id) = 1, 'new', 'repeat')
        AS merged_status
FROM eligible_credits
JOIN (SELECT credit_hub_id, min(member) AS group_id FROM reached GROUP BY ALL) USING (credit_hub_id)
