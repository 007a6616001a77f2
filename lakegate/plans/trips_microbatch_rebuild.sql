WITH staged AS (
  SELECT CASE WHEN regexp_full_match(VendorID, '[+-]?[0-9]+') THEN TRY_CAST(VendorID AS INTEGER) END AS vendor_id,
         CASE WHEN regexp_full_match(RatecodeID, '[+-]?[0-9]+') THEN TRY_CAST(RatecodeID AS INTEGER) END AS rate_code_id,
         CASE WHEN regexp_full_match(PULocationID, '[+-]?[0-9]+') THEN TRY_CAST(PULocationID AS INTEGER) END AS pickup_location_id,
         CASE WHEN regexp_full_match(DOLocationID, '[+-]?[0-9]+') THEN TRY_CAST(DOLocationID AS INTEGER) END AS dropoff_location_id,
         lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
         passenger_count, CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance, trip_type,
         CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(extra AS DECIMAL(38,9)) AS extra,
         CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax, CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
         CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(38,9)) AS total_amount, payment_type, 'Green' AS service_type, filename
  FROM green_trips WHERE VendorID IS NOT NULL
  UNION ALL
  SELECT CAST(VendorID AS INTEGER), CAST(RatecodeID AS INTEGER), CAST(PULocationID AS INTEGER),
         CAST(DOLocationID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag,
         passenger_count, CAST(trip_distance AS DECIMAL(38,9)), 1,
         CAST(fare_amount AS DECIMAL(38,9)), CAST(extra AS DECIMAL(38,9)), CAST(mta_tax AS DECIMAL(38,9)),
         CAST(tip_amount AS DECIMAL(38,9)), CAST(tolls_amount AS DECIMAL(38,9)), CAST(0 AS DECIMAL(38,9)),
         CAST(improvement_surcharge AS DECIMAL(38,9)), CAST(total_amount AS DECIMAL(38,9)), payment_type,
         'Yellow', filename
  FROM yellow_trips WHERE VendorID IS NOT NULL
),
target AS (SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM staged WHERE filename LIKE '%\_2024-01.%' ESCAPE '\')
SELECT pickup_date, service_type, vendor_id, pickup_datetime, total_amount FROM target
WHERE pickup_date IS NULL OR NOT (pickup_date >= DATE '2024-01-25' AND pickup_date < DATE '2024-02-05')
UNION ALL
SELECT CAST(pickup_datetime AS DATE), service_type, vendor_id, pickup_datetime, total_amount FROM staged
WHERE CAST(pickup_datetime AS DATE) >= DATE '2024-01-25' AND CAST(pickup_datetime AS DATE) < DATE '2024-02-05'
