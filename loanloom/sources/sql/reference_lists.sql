SELECT CASE ref_type WHEN 'currency' THEN 'currencies' WHEN 'product' THEN 'loan_types'
                     WHEN 'region' THEN 'regions' ELSE 'credit_tiers' END AS list_type,
       code, name, category
FROM ref_entry
WHERE ref_type = 'tier' OR is_active AND ref_type IN ('currency', 'product', 'region')
UNION ALL
SELECT 'loan_statuses', *, NULL FROM (VALUES
    ('pending', 'Pending Review'), ('approved', 'Approved'), ('rejected', 'Rejected'),
    ('withdrawn', 'Withdrawn'), ('active', 'Active'), ('paid_off', 'Paid Off'),
    ('defaulted', 'Defaulted'), ('cancelled', 'Cancelled'))
