SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance FROM green_trips
WHERE trip_distance IS NOT NULL ORDER BY trip_distance DESC, pickup_date ASC LIMIT 1
