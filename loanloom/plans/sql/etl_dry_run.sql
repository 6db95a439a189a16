SELECT target_table, rows_extracted, rows_transformed, records - rows_transformed AS rows_rejected,
       coalesce(round(rows_rejected * 100000 // nullif(records, 0) * 0.001, 2), 0) AS error_rate_pct
FROM (VALUES
    ('dim_user', (SELECT count(*) FROM app_user), (SELECT count(*) FROM users),
     (SELECT count(*) FROM valid_users)),
    ('dim_loan_product', (SELECT count(*) FROM products), (SELECT count(*) FROM products),
     (SELECT count(*) FROM products)),
    ('fact_loan_transactions', (SELECT count(*) FROM loan), (SELECT count(*) FROM loans),
     (SELECT count(*) FROM valid_loans))
) counts(target_table, rows_extracted, records, rows_transformed)
