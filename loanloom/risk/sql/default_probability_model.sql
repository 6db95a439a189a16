-- Leaves out probability_of_default.
WITH labelled AS (
    SELECT id AS application_id, created_at,
           CASE WHEN id IN (SELECT application_id FROM loans WHERE status = 'defaulted') THEN 1
                WHEN id IN (SELECT application_id FROM loans WHERE status = 'paid_off') THEN 0
           END AS label
    FROM applications
)
SELECT application_id,
       CASE WHEN label IS NULL THEN 'unlabelled' WHEN created_at < '2025-01-01' THEN 'train'
            ELSE 'test' END AS split,
       label
FROM labelled
