-- Leaves out message.
WITH findings AS (
    SELECT 'app_user' AS source_table, id, updated_at, unnest([
        ('email', 'NULL_VALUE', email IS NULL OR trim(email, ' ') = ''),
        ('role', 'NULL_VALUE', role IS NULL),
        ('role', 'INVALID_ENUM', role NOT IN ('borrower', 'lender', 'admin')),
        ('credit_score', 'OUT_OF_RANGE', credit_score NOT BETWEEN 300 AND 850)]) AS rule
    FROM user_rows
    UNION ALL
    SELECT 'loan', id, updated_at, unnest([
        ('borrower_id', 'NULL_VALUE', borrower_id IS NULL),
        ('principal_amount', 'NULL_VALUE', principal_amount IS NULL),
        ('interest_rate', 'NULL_VALUE', interest_rate IS NULL),
        ('term_months', 'NULL_VALUE', term_months IS NULL),
        ('status', 'NULL_VALUE', status IS NULL),
        ('status', 'INVALID_ENUM', status NOT IN ('pending', 'approved', 'rejected', 'withdrawn',
                                                  'active', 'paid_off', 'defaulted', 'cancelled')),
        ('interest_rate', 'OUT_OF_RANGE', interest_rate NOT BETWEEN 0 AND 100),
        ('principal_amount', 'OUT_OF_RANGE', principal_amount <= 0),
        ('term_months', 'OUT_OF_RANGE', term_months <= 0),
        ('borrower_id', 'INVALID_FK',
         borrower_id IS NOT NULL AND borrower_id NOT IN (SELECT id FROM app_user))])
    FROM loan_rows
)
SELECT source_table, id AS record_id, updated_at, rule[1] AS field, rule[2] AS error_type,
       1::BIGINT AS occurrences
FROM findings WHERE rule[3]
UNION ALL
SELECT source_table, id, updated_at, 'id', 'DUPLICATE', count(*) - 1
FROM (SELECT 'app_user' AS source_table, id, updated_at FROM app_user
      UNION ALL SELECT 'loan', id, updated_at FROM loan)
GROUP BY 1, 2, 3 HAVING count(*) > 1
