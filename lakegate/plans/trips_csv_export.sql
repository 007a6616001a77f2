SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime, PULocationID,
       CAST(total_amount AS VARCHAR) AS total_amount
FROM yellow_trips WHERE filename = 'yellow_tripdata_2024-01.csv.gz'
