WITH lines AS (
    SELECT ts, try_cast(line AS JSON) ->> 'logger' AS logger,
           try_cast(line AS JSON) ->> 'message' AS message
    FROM ops WHERE kind = 'log'
)
SELECT try_cast(regexp_extract(logger, '^etl\.run_([0-9]+)$', 1) AS BIGINT) AS run_id,
       regexp_extract(message, '^\[([A-Z_]+)\]', 1) AS error_code, count(*) AS occurrences,
       count(DISTINCT message) AS distinct_messages, min(ts) AS first_at, max(ts) AS last_at
FROM lines WHERE run_id IS NOT NULL AND error_code != '' GROUP BY 1, 2
