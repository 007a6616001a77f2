SELECT date_trunc('hour', make_timestamp(CAST(failedAt AS BIGINT) * 1000)) AS failed_hour, errorStage, errorType, status,
       CAST(count(*) AS BIGINT) AS dead_letters, CAST(count(DISTINCT idempotencyKey) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE status = 'RETRYABLE') AS BIGINT) AS retryable
FROM (SELECT DISTINCT * FROM retry_control) GROUP BY ALL
