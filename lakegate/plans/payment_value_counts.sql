SELECT coalesce(CAST(payment_type AS VARCHAR), 'missing') AS payment_type, CAST(count(*) AS BIGINT) AS "count"
FROM green_trips GROUP BY 1
