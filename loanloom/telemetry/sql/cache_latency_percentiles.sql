-- Leaves out p50_ms, p95_ms, p99_ms.
SELECT ts::DATE AS event_date, coalesce(operation, 'general') AS operation, outcome,
       count(*) AS calls
FROM ops WHERE kind = 'cache' AND outcome IN ('hit', 'miss') AND latency_ms > 0 GROUP BY 1, 2, 3
