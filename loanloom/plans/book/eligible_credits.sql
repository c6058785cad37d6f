SELECT *, if(credit_no = 1, 'new', 'repeat') AS client_status
FROM (
    SELECT
        *,
        date_trunc('month', disb_date)::DATE AS disb_month,
        row_number() OVER (PARTITION BY customer_hub_id ORDER BY disb_date NULLS LAST, credit_hub_id) AS credit_no
    FROM credits
    -- The product codes that the bank leaves out of risk reporting.
    WHERE product_id NOT IN (
        1205, 1206, 1207, 1210, 1223, 1224, 1237, 1238, 1239, 1240,
        1241, 1242, 1244, 1248, 1258, 1269, 1288, 1289, 1291
    )
)
