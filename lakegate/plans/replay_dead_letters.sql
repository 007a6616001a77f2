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
),
found AS (
  SELECT s.dlqId, s.sourceTopic, s.recordType, s.payloadGcsPath, max(l.rawPayload) AS raw, count(l.payloadGcsPath) AS hits
  FROM sel s LEFT JOIN dead_letter_lake l ON l.payloadGcsPath = s.payloadGcsPath
  GROUP BY ALL
),
o AS (
  SELECT *, CASE WHEN recordType NOT IN ('aviation', 'finance', 'geo') OR coalesce(payloadGcsPath, '') = '' THEN 'skipped'
                 WHEN hits = 0 THEN 'missing' ELSE 'sent' END AS outcome
  FROM found
)
SELECT dlqId, outcome,
       CASE WHEN outcome = 'sent' THEN 'retry_' || recordType || '_data' END AS topic,
       CASE WHEN outcome = 'sent' THEN '{"sourceTopic":' || coalesce(CAST(to_json(sourceTopic) AS VARCHAR), 'null')
                                       || ',"payload":' || raw || '}' END AS message
FROM o
