-- Leaves out code, message, value.
SELECT table_name, record_id, rule[1] AS field
FROM (
    SELECT 'loan_application' AS table_name, id AS record_id, unnest([
        ('amount', amount > 0), ('term_months', term_months BETWEEN 1 AND 360),
        ('currency_code', length(currency_code) <= 3)]) AS rule
    FROM applications
    UNION ALL
    SELECT 'loan_offer', offer_id, unnest([
        ('principal_amount', principal_amount >= 25),
        ('term_months', term_months BETWEEN 1 AND 360),
        ('interest_rate_apr', interest_rate_apr BETWEEN 0 AND 100),
        ('currency_code', length(currency_code) <= 3)])
    FROM offers
)
WHERE NOT rule[2]
