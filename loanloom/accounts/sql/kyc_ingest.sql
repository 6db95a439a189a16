SELECT id AS user_id, kyc.document_type, sha256(kyc.document_number) AS id_hash,
       'pending' AS status,
       updated_at AS submitted_at,
       count(DISTINCT kyc.document_number) OVER w - 1 AS refused_documents
FROM user_rows WHERE kyc.document_number != '' WINDOW w AS (PARTITION BY id)
QUALIFY updated_at = min(updated_at) OVER w
