WITH lines AS (
    SELECT event_id, (json_type(try_cast(line AS JSON)) = 'OBJECT') IS TRUE AS is_parsed,
           try_cast(if(is_parsed, line, NULL) AS JSON) AS doc
    FROM ops WHERE kind = 'log'
)
SELECT event_id, is_parsed,
       make_timestamp(epoch_us(try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ))) AS logged_at,
       CASE WHEN upper(doc ->> 'level') IN ('INFO', 'WARNING', 'CRITICAL')
           THEN upper(doc ->> 'level')
            WHEN is_parsed THEN 'ERROR' END AS severity,
       doc ->> 'correlation_id' AS correlation_id,
       try_cast(regexp_extract(doc ->> 'logger', '^etl\.run_([0-9]+)$', 1) AS BIGINT) AS run_id,
       doc ->> 'step' AS step, doc ->> 'message' AS message,
       nullif(regexp_extract(message, '^\[([A-Z_]+)\]', 1), '') AS error_code,
       try_cast(regexp_extract(doc ->> '$.metrics.rows_processed', '^-?[0-9]+$') AS BIGINT)
           AS rows_processed
FROM lines
