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
SELECT sel.dlqId,
       CASE WHEN sel.recordType NOT IN ('aviation', 'finance', 'geo') OR coalesce(sel.payloadGcsPath, '') = ''
            THEN 'skipped' WHEN s.dlqId IS NULL THEN 'missing' ELSE 'sent' END AS outcome,
       CASE WHEN s.dlqId IS NOT NULL THEN 'RETRIED' ELSE sel.status END AS status,
       CASE WHEN s.dlqId IS NOT NULL THEN sel.retryCount + 1 ELSE sel.retryCount END AS retryCount,
       CASE WHEN s.dlqId IS NOT NULL THEN 1759881600000 + 3600000 ELSE sel.nextRetryAt END AS nextRetryAt,
       CASE WHEN s.dlqId IS NOT NULL THEN 1759881600000 ELSE sel.lastRetriedAt END AS lastRetriedAt
FROM sel LEFT JOIN sent s ON sel.dlqId = s.dlqId
