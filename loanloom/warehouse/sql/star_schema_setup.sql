SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
       strftime(d, '%U')::INT AS week_of_year, day(d)::INT AS day_of_month,
       dayofweek(d)::INT + 1 AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend,
       d = last_day(d) AS is_month_end, is_month_end AND month(d) % 3 = 0 AS is_quarter_end,
       year(d)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter
FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) days(d)
