WITH forms AS (
    SELECT *, try_cast(new_values AS JSON) ->> 'rating' AS stars,
           coalesce(try_cast(new_values AS JSON) ->> 'comment', '') AS review_text
    FROM audit WHERE action = 'rating_submitted' AND user_id IS NOT NULL
)
SELECT id AS rating_id, user_id AS reviewer_id, stars::INT AS rating, review_text, created_at,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS recency
FROM forms WHERE stars IN ('1', '2', '3', '4', '5') AND length(review_text) <= 1000
