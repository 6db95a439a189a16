-- Leaves out old_values, new_values.
SELECT 'loan' AS table_name, id AS record_id, updated_at AS changed_at, 'UPDATE' AS action,
       borrower_id AS user_id, lag(status) OVER w AS old_status, status AS new_status,
       lag(outstanding_balance) OVER w AS old_balance, outstanding_balance AS new_balance
FROM loan_rows WINDOW w AS (PARTITION BY id ORDER BY updated_at)
QUALIFY row_number() OVER w > 1
    AND (old_status IS DISTINCT FROM new_status OR old_balance IS DISTINCT FROM new_balance)
UNION ALL
SELECT 'user', id, min(updated_at), 'INSERT', id, NULL, NULL, NULL, NULL FROM app_user GROUP BY id
