WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT dlqId, sourceTopic, recordType, errorStage, errorType, errorClassification, status,
           CAST(retryCount AS BIGINT) AS retryCount, CAST(maxRetries AS BIGINT) AS maxRetries, nextRetryAt, failedAt,
           lastRetriedAt, payloadGcsPath, idempotencyKey,
           row_number() OVER (PARTITION BY dlqId ORDER BY retryCount DESC NULLS LAST, nextRetryAt DESC NULLS LAST,
                 sourceTopic, recordType, errorStage, errorType, errorClassification, status, maxRetries, failedAt,
                 lastRetriedAt, payloadGcsPath, idempotencyKey) AS rn
    FROM retry_control) WHERE rn = 1
),
sel AS (
  SELECT * FROM cur
  WHERE status = 'RETRYABLE' AND errorClassification = 'TRANSIENT' AND retryCount < maxRetries
    AND nextRetryAt <= 1759881600000
  ORDER BY nextRetryAt, dlqId LIMIT 100
),
sent AS (
  SELECT s.dlqId FROM sel s
  WHERE s.recordType IN ('aviation', 'finance', 'geo') AND coalesce(s.payloadGcsPath, '') <> ''
    AND EXISTS (SELECT 1 FROM dead_letter_lake l WHERE l.payloadGcsPath = s.payloadGcsPath)
)
SELECT c.dlqId, c.sourceTopic, c.recordType, c.errorStage, c.errorType, c.errorClassification,
       CASE WHEN s.dlqId IS NOT NULL THEN 'RETRIED' ELSE c.status END AS status,
       CASE WHEN s.dlqId IS NOT NULL THEN c.retryCount + 1 ELSE c.retryCount END AS retryCount,
       c.maxRetries,
       CASE WHEN s.dlqId IS NOT NULL THEN 1759881600000 + 3600000 ELSE c.nextRetryAt END AS nextRetryAt,
       c.failedAt,
       CASE WHEN s.dlqId IS NOT NULL THEN 1759881600000 ELSE c.lastRetriedAt END AS lastRetriedAt,
       c.payloadGcsPath, c.idempotencyKey
FROM cur c LEFT JOIN sent s ON c.dlqId = s.dlqId
