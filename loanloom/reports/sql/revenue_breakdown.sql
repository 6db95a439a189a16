SELECT breakdown_by, coalesce(label, 'unknown') AS label,
       round(sum(interest), 2) AS interest_revenue,
       round(sum(fee), 2) AS fee_revenue, interest_revenue + fee_revenue AS total_revenue
FROM (
    SELECT unnest(['month', 'quarter', 'year', 'product_type', 'geography']) AS breakdown_by,
           unnest([strftime(e.created_at, '%Y-%m'),
                   year(e.created_at) || '-Q' || quarter(e.created_at),
                   year(e.created_at)::TEXT, p.category, r.code]) AS label,
           interest, fee
    FROM earnings e LEFT JOIN products p ON p.code = product_code
    LEFT JOIN users u ON u.id = borrower_id LEFT JOIN regions r ON r.code = region_code
    WHERE e.created_at BETWEEN '2025-02-15' AND '2026-02-15'
)
GROUP BY 1, 2
