-- uses: issued_credits, russian_labels
SELECT * REPLACE (
    (SELECT russian FROM russian_labels WHERE english = closed_same_day) AS closed_same_day,
    (SELECT russian FROM russian_labels WHERE english = client_status) AS client_status
)
FROM issued_credits
