-- uses: roll_rate_matrix
SELECT * EXCLUDE (credit_share, balance_share) FROM roll_rate_matrix
