WITH nn AS (
  UNPIVOT (SELECT CAST(count(*) - count(VendorID) AS BIGINT) AS VendorID, CAST(count(*) - count(lpep_pickup_datetime) AS BIGINT) AS lpep_pickup_datetime, CAST(count(*) - count(lpep_dropoff_datetime) AS BIGINT) AS lpep_dropoff_datetime, CAST(count(*) - count(store_and_fwd_flag) AS BIGINT) AS store_and_fwd_flag, CAST(count(*) - count(RatecodeID) AS BIGINT) AS RatecodeID, CAST(count(*) - count(PULocationID) AS BIGINT) AS PULocationID, CAST(count(*) - count(DOLocationID) AS BIGINT) AS DOLocationID, CAST(count(*) - count(passenger_count) AS BIGINT) AS passenger_count, CAST(count(*) - count(trip_distance) AS BIGINT) AS trip_distance, CAST(count(*) - count(fare_amount) AS BIGINT) AS fare_amount, CAST(count(*) - count(extra) AS BIGINT) AS extra, CAST(count(*) - count(mta_tax) AS BIGINT) AS mta_tax, CAST(count(*) - count(tip_amount) AS BIGINT) AS tip_amount, CAST(count(*) - count(tolls_amount) AS BIGINT) AS tolls_amount, CAST(count(*) - count(ehail_fee) AS BIGINT) AS ehail_fee, CAST(count(*) - count(improvement_surcharge) AS BIGINT) AS improvement_surcharge, CAST(count(*) - count(total_amount) AS BIGINT) AS total_amount, CAST(count(*) - count(payment_type) AS BIGINT) AS payment_type, CAST(count(*) - count(trip_type) AS BIGINT) AS trip_type, CAST(count(*) - count(congestion_surcharge) AS BIGINT) AS congestion_surcharge, CAST(count(*) - count(filename) AS BIGINT) AS filename FROM green_trips)
  ON COLUMNS(*) INTO NAME column_name VALUE failures
),
u AS (
  SELECT 'VendorID' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM
    (SELECT VendorID FROM green_trips WHERE VendorID IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'filename', CAST(count(*) AS BIGINT) FROM
    (SELECT filename FROM green_trips WHERE filename IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
SELECT 'not_null' AS check_name, column_name, failures FROM nn WHERE failures > 0
UNION ALL SELECT 'unique', column_name, failures FROM u WHERE failures > 0
