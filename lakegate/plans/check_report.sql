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
c AS (
  SELECT 'check_not_null' AS check_name, (SELECT count(*) FROM green_trips WHERE payment_type IS NULL) AS failures
  UNION ALL SELECT 'check_accepted_values', (SELECT count(*) FROM (SELECT payment_type FROM yellow_trips
      WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1))
  UNION ALL SELECT 'check_zone_relationship', (SELECT count(*) FROM (
      SELECT CASE WHEN regexp_full_match(PULocationID, '[+-]?[0-9]+') THEN TRY_CAST(PULocationID AS INTEGER) END AS f FROM yellow_trips)
      WHERE f IS NOT NULL AND f NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL))
  UNION ALL SELECT 'check_negative_amounts', (SELECT count(*) FROM yellow_trips WHERE total_amount < 0)
  UNION ALL SELECT 'check_unique_key', (SELECT count(*) FROM (
      SELECT 1 FROM staged WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
      GROUP BY vendor_id, pickup_datetime, pickup_location_id, service_type HAVING count(*) > 1))
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures > 0 AS should_warn, failures > 0 AS should_error FROM c
