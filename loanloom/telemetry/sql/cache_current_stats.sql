WITH calls AS (
    SELECT *, date_trunc('minute', ts) = '2026-02-14 23:59:00' AS is_now,
           is_now AND latency_ms > 0 AS is_timed,
           row_number() OVER (PARTITION BY outcome, is_timed ORDER BY ts DESC, event_id DESC) AS n,
           if(is_timed AND n <= 1000, (latency_ms * 1000)::BIGINT, NULL) AS micros
    FROM ops WHERE kind = 'cache'
)
SELECT count(*) FILTER (is_now AND outcome = 'hit') AS minute_hits,
       count(*) FILTER (is_now AND outcome = 'miss') AS minute_misses,
       count(*) FILTER (is_now AND outcome = 'error') AS minute_errors,
       coalesce(round(minute_hits * 100000 // nullif(minute_hits + minute_misses, 0) * 0.001, 2), 0)
           AS minute_hit_ratio,
       count(*) FILTER (outcome = 'hit') AS total_hits,
       count(*) FILTER (outcome = 'miss') AS total_misses,
       count(*) FILTER (outcome = 'error') AS total_errors,
       coalesce(round(total_hits * 100000 // nullif(total_hits + total_misses, 0) * 0.001, 2), 0)
           AS total_hit_ratio,
       coalesce(round(sum(micros) FILTER (outcome = 'hit')
                      // count(micros) FILTER (outcome = 'hit') * 0.001, 2), 0) AS avg_cache_ms,
       coalesce(round(sum(micros) FILTER (outcome = 'miss')
                      // count(micros) FILTER (outcome = 'miss') * 0.001, 2), 0) AS avg_db_ms,
       coalesce(round((avg_db_ms * 100000)::HUGEINT
                      // nullif(avg_cache_ms * 100, 0)::HUGEINT * 0.001, 2), 0) AS speedup_factor
FROM calls
