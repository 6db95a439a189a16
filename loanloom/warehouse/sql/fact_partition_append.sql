SELECT CASE WHEN year(loan_day) < 2025 THEN 'p2024' WHEN year(loan_day) > 2025 THEN 'p_future'
            ELSE 'p2025q' || quarter(loan_day) END AS partition_name,
       count(*) AS fact_rows, count(*) FILTER (updated_at >= '2025-10-01') AS rows_appended,
       sum(principal_amount) AS total_principal
FROM valid_loans GROUP BY 1
