WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT dlqId, sourceTopic, recordType, errorStage, errorType, errorClassification, status,
           CAST(retryCount AS BIGINT) AS retryCount, CAST(maxRetries AS BIGINT) AS maxRetries, nextRetryAt, failedAt,
           lastRetriedAt, payloadGcsPath, idempotencyKey,
           row_number() OVER (PARTITION BY dlqId ORDER BY retryCount DESC NULLS LAST, nextRetryAt DESC NULLS LAST,
                 sourceTopic, recordType, errorStage, errorType, errorClassification, status, maxRetries, failedAt,
                 lastRetriedAt, payloadGcsPath, idempotencyKey) AS rn
    FROM retry_control) WHERE rn = 1
)
SELECT dlqId, sourceTopic, recordType, payloadGcsPath, retryCount, maxRetries, nextRetryAt FROM cur
WHERE status = 'RETRYABLE' AND errorClassification = 'TRANSIENT' AND retryCount < maxRetries
  AND nextRetryAt <= 1759881600000
ORDER BY nextRetryAt, dlqId LIMIT 100
