SELECT CAST(count(*) AS BIGINT) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-02-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2024-03-01 00:00:00'
  AND trip_distance <= 1
