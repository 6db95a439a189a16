SELECT if(row_number() OVER w = 1, 'origination', 'status_change') AS transaction_type,
       id AS source_id, updated_at AS event_at, id AS loan_id,
       strftime(updated_at, '%Y%m%d')::INT AS date_key,
       if(row_number() OVER w = 1, principal_amount, outstanding_balance) AS amount,
       status AS loan_status
FROM loan_rows WINDOW w AS (PARTITION BY id ORDER BY updated_at)
QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
UNION ALL
SELECT 'payment', pay_id, p.created_at, loan_id, strftime(p.created_at, '%Y%m%d')::INT, amount,
       l.status
FROM posted p ASOF LEFT JOIN loan_rows l ON l.id = loan_id AND p.created_at >= l.updated_at
WHERE loan_id IN (SELECT id FROM loan)
