SELECT payment_type AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM yellow_trips
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1
