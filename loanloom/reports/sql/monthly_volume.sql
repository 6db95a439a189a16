SELECT *, (row_number() OVER (ORDER BY year DESC, month DESC))::INT AS recency
FROM (
    SELECT year(loan_day)::INT AS year, month(loan_day)::INT AS month,
           monthname(loan_day) AS month_name, count(*) AS originations,
           sum(principal_amount) AS volume
    FROM valid_loans WHERE year BETWEEN 2024 AND 2026 GROUP BY 1, 2, 3
)
