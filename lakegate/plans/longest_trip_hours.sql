SELECT max((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 3600.0) AS max_hours
FROM yellow_trips
