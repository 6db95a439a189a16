WITH RECURSIVE held AS MATERIALIZED (
    FROM (SELECT id, 'phone' AS kind, phone AS identifier FROM users
          UNION SELECT id, 'document', kyc.document_number FROM users
          UNION SELECT user_id, 'address', ip_address FROM audit
                WHERE action = 'application_submitted' AND user_id IN (SELECT id FROM users))
    WHERE identifier != ''
    QUALIFY count(*) OVER (PARTITION BY kind, identifier) BETWEEN 2 AND 20
), reach AS (
    SELECT id AS user_id, id AS other FROM held
    UNION
    SELECT user_id, b.id FROM reach JOIN held a ON a.id = other JOIN held b USING (kind, identifier)
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY 1
