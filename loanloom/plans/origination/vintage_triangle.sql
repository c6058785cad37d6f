-- uses: cohort_months
PIVOT (SELECT *, 'mob_' || mob AS heading, bad_count / credit_count AS bad_share FROM cohort_months)
ON heading IN (
    'mob_0', 'mob_1', 'mob_2', 'mob_3', 'mob_4', 'mob_5', 'mob_6', 'mob_7', 'mob_8', 'mob_9', 'mob_10', 'mob_11'
)
USING max(bad_share)
GROUP BY disb_month, client_status, credit_count
