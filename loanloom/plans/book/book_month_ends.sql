SELECT last_day(DATE '2025-06-01' + to_months(n::INT)) AS month_end FROM range(13) AS months(n)
