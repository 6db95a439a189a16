WITH RECURSIVE requests AS MATERIALIZED (
    SELECT id, record_id, action,
           row_number() OVER (PARTITION BY record_id ORDER BY created_at, id) AS turn
    FROM audit WHERE action IN ('approve_requested', 'reject_requested')
), walk AS (
    SELECT NULL::BIGINT AS request_id, id AS application_id, 0::BIGINT AS turn,
           status AS status_before, status AS status_after
    FROM applications
    UNION ALL
    SELECT r.id, application_id, r.turn, status_after,
           CASE WHEN action = 'approve_requested'
                     AND status_after IN ('pending', 'under_review', 'submitted') THEN 'approved'
                WHEN action = 'reject_requested'
                     AND status_after IN ('pending', 'under_review') THEN 'rejected'
                ELSE status_after END
    FROM walk JOIN requests r ON record_id = application_id AND r.turn = walk.turn + 1
)
SELECT id AS request_id, record_id AS application_id,
       CASE WHEN walk.request_id IS NULL THEN 'not_found'
            WHEN status_before != status_after THEN 'applied' ELSE 'not_pending' END AS outcome,
       status_before, status_after
FROM requests LEFT JOIN walk ON walk.request_id = id
