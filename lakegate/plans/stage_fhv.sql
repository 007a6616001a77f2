SELECT dispatching_base_num,
       try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       CAST(round(PUlocationID) AS INTEGER) AS pickup_location_id,
       CAST(round(DOlocationID) AS INTEGER) AS dropoff_location_id,
       CAST(round(SR_Flag) AS INTEGER) AS sr_flag,
       Affiliated_base_number AS affiliated_base_number
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
  AND year(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) = 2024
