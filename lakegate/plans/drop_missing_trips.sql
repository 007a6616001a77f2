SELECT filename, lpep_pickup_datetime, passenger_count, payment_type FROM green_trips
WHERE passenger_count IS NOT NULL AND payment_type IS NOT NULL AND RatecodeID IS NOT NULL
