WITH runs AS (
    SELECT run_id,
           ['success', 'partial', 'running', 'failed'][max(
               CASE WHEN outcome = 'failed' THEN 4 WHEN outcome = 'running' THEN 3
                    WHEN outcome IN ('success', 'skipped') THEN 1 ELSE 2 END)] AS run_status,
           coalesce(sum(rows_processed) FILTER (step_type = 'extract'), 0)::BIGINT
               AS rows_extracted,
           coalesce(sum(rows_processed) FILTER (step_type = 'transform'), 0)::BIGINT
               AS rows_transformed,
           coalesce(sum(rows_processed) FILTER (step_type = 'load'), 0)::BIGINT AS rows_loaded,
           coalesce(sum(rows_rejected) FILTER (step_type = 'transform'), 0)::BIGINT
               AS rows_rejected,
           coalesce(sum(duration_seconds), 0) AS duration_seconds
    FROM ops WHERE kind = 'step' AND run_id IS NOT NULL GROUP BY 1
)
SELECT *,
       coalesce(round(rows_rejected::HUGEINT * 100000
                      // nullif(rows_transformed + rows_rejected, 0) * 0.001, 2), 0)
                          AS error_rate_pct,
       round(rows_loaded::HUGEINT * 10000 // nullif(duration_seconds * 100, 0)::HUGEINT * 0.01, 1)
           AS rows_per_sec
FROM runs
