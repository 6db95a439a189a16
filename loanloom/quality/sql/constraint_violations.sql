SELECT table_name, id AS record_id, rule[1] AS column_name
FROM (
    SELECT 'app_user' AS table_name, id, unnest([
        ('credit_score', credit_score BETWEEN 300 AND 850),
        ('role', role IN ('borrower', 'lender', 'admin')),
        ('kyc.status', lower(kyc.status) IN ('pending', 'approved', 'rejected'))]) AS rule
    FROM users
    UNION ALL
    SELECT 'wallet_account', id, unnest([
        ('balance', balance >= 0), ('status', lower(status) IN ('active', 'frozen', 'closed'))])
    FROM wallet_account
    UNION ALL
    SELECT 'loan_application', id, unnest([
        ('amount', amount > 0), ('term_months', term_months > 0),
        ('interest_rate', interest_rate BETWEEN 0 AND 100),
        ('status', status IN ('pending', 'submitted', 'under_review',
                              'approved', 'rejected', 'withdrawn'))])
    FROM applications
    UNION ALL
    SELECT 'loan', id, unnest([
        ('principal_amount', principal_amount > 0), ('term_months', term_months > 0),
        ('interest_rate', interest_rate BETWEEN 0 AND 100),
        ('outstanding_balance', outstanding_balance >= 0),
        ('status', status IN ('active', 'paid_off', 'defaulted', 'cancelled'))])
    FROM loans
    UNION ALL
    SELECT 'transaction_ledger', id,
           ('transaction_type', transaction_type IN ('deposit', 'withdrawal', 'loan_disbursement',
                                                     'loan_repayment', 'fee', 'interest',
                                                     'transfer'))
    FROM ledger
    UNION ALL
    SELECT 'repayment_schedule', id, unnest([
        ('principal_amount', principal_amount >= 0), ('interest_amount', interest_amount >= 0),
        ('paid_amount', paid_amount >= 0),
        ('status', status IN ('pending', 'paid', 'overdue', 'partial'))])
    FROM instalments
)
WHERE NOT rule[2]
