SELECT
    doc_id,
    max(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    doc_id = max(doc_id) OVER equal_texts AS kept,
    sha256(normal_text) AS text_sha256
FROM (
    SELECT
        doc_id,
        translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS normal_text
    FROM documents
)
WINDOW equal_texts AS (PARTITION BY normal_text)
