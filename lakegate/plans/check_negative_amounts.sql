SELECT filename, tpep_pickup_datetime, total_amount FROM yellow_trips WHERE total_amount < 0
