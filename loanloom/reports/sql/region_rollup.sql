WITH RECURSIVE paths AS (
    SELECT code AS region, code AS above, parent_code, [code] AS seen FROM regions
    UNION ALL
    SELECT region, r.code, r.parent_code, list_append(seen, r.code)
    FROM paths JOIN regions r ON r.code = paths.parent_code WHERE NOT list_contains(seen, r.code)
), roots AS (FROM paths ANTI JOIN regions ON code = paths.parent_code),
totals AS (
    SELECT above AS code, count(DISTINCT u.id) AS user_count, count(l.id) AS loan_count,
           coalesce(sum(principal_amount), 0) AS total_principal
    FROM paths LEFT JOIN users u ON region_code = region LEFT JOIN loans l ON borrower_id = u.id
    GROUP BY 1
)
SELECT r.code AS region_code, p.name AS parent_name, above AS root_code,
       len(seen)::INT - 1 AS depth,
       user_count, loan_count, total_principal
FROM regions r JOIN totals t ON t.code = r.code
LEFT JOIN regions p ON p.code = r.parent_code LEFT JOIN roots ON region = r.code
