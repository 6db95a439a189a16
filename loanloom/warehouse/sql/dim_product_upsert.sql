-- Leaves out product_key.
SELECT code AS product_code, name AS product_name, category,
       CASE WHEN max_term_months IS NULL THEN 'unknown' WHEN max_term_months <= 6 THEN 'short'
            WHEN max_term_months <= 24 THEN 'medium' ELSE 'long' END AS term_category,
       min_amount, max_amount, base_interest_rate, 'standard' AS risk_tier,
       DATE '2026-02-14' AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
FROM products
