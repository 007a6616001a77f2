SELECT dlqId, CAST(failedAt AS BIGINT) AS failedAt, errorStage FROM dead_letter_lake
WHERE failedAt IS NULL OR CAST(make_timestamp(failedAt * 1000) AS DATE) >= DATE '2026-01-03' - INTERVAL 90 DAY
