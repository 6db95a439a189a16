SELECT *, round(rows_processed::HUGEINT * 10000
                // nullif(duration_seconds * 100, 0)::HUGEINT * 0.01, 1) AS rows_per_sec
FROM (
    SELECT run_id, operation AS step_name,
           coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
           coalesce(sum(duration_seconds), 0) AS duration_seconds
    FROM ops WHERE kind = 'step' AND run_id IS NOT NULL GROUP BY 1, 2
)
