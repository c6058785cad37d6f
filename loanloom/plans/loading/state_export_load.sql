WITH fields AS (
    SELECT line_id, [trim(field, ' ') FOR field IN string_split(raw_line, ';')] AS f FROM state_export
),
bounds AS (
    SELECT
        *,
        split_part(f[4][2:-2], ',', 1) AS low_text,
        split_part(f[4][2:-2], ',', 2) AS high_text,
        if(regexp_full_match(low_text, '\d{4}-\d\d-\d\d') AND low_text >= '0001', try_cast(low_text AS DATE), NULL)
            AS low,
        if(regexp_full_match(high_text, '\d{4}-\d\d-\d\d') AND high_text >= '0001', try_cast(high_text AS DATE), NULL)
            AS high,
        low + (f[4][1] = '(')::INT AS first_day,
        high + (f[4][-1] = ']')::INT AS end_day
    FROM fields
),
judged AS (
    SELECT
        *,
        CASE
            WHEN f IS NULL OR len(f) != 8 THEN 'bad_shape'
            WHEN f[1] = 'state_id' THEN 'header'
            WHEN NOT list_bool_and([regexp_full_match(id, '\d{1,18}') FOR id IN f[1:3]])
                OR NOT list_bool_and([regexp_full_match(amount, '|-?\d{1,16}(\.\d\d?)?') FOR amount IN f[5:6]])
                OR NOT list_bool_and([regexp_full_match(overdue, '|-?\d{1,9}') FOR overdue IN f[7:8]]) THEN 'bad_value'
            WHEN f[4] = 'empty' THEN 'empty'
            WHEN NOT regexp_full_match(f[4], '[\[(][^,]*,[^,]*[\])]')
                OR (low IS NULL AND low_text NOT IN ('', '-infinity'))
                OR (high IS NULL AND high_text NOT IN ('', 'infinity'))
                OR low > high THEN 'bad_range'
            WHEN first_day >= end_day THEN 'empty'
            ELSE 'ok'
        END AS line_status
    FROM bounds
)
SELECT
    line_id,
    line_status,
    try_cast(f[1] AS BIGINT) AS state_id,
    try_cast(f[2] AS BIGINT) AS credit_hub_id,
    try_cast(f[3] AS BIGINT) AS credit_id,
    if(line_status = 'ok', first_day, NULL) AS valid_from,
    if(line_status = 'ok', end_day, NULL) AS valid_to,
    try_cast(f[5] AS DECIMAL(18, 2)) AS som_balance,
    try_cast(f[6] AS DECIMAL(18, 2)) AS percents_som,
    try_cast(f[7] AS INT) AS overdue_days,
    try_cast(f[8] AS INT) AS overdue_mainsumm_days
FROM judged
WHERE line_status IN ('ok', 'empty')
UNION ALL BY NAME
SELECT line_id, line_status FROM judged WHERE line_status NOT IN ('ok', 'empty')
