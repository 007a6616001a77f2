WITH m AS (SELECT max("timestamp") AS max_loaded_at FROM feed_messages)
SELECT max_loaded_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-10-10 00:00:00+00') - epoch_us(max_loaded_at)) / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN floor((epoch_us(TIMESTAMPTZ '2025-10-10 00:00:00+00') - epoch_us(max_loaded_at)) / 1000000) > 86400 THEN 'error'
            WHEN floor((epoch_us(TIMESTAMPTZ '2025-10-10 00:00:00+00') - epoch_us(max_loaded_at)) / 1000000) > 43200 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
