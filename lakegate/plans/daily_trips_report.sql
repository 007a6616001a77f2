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
ranked AS (
  SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, service_type, row_number() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
                                           ORDER BY dropoff_datetime ASC NULLS LAST, rate_code_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM staged
),
enriched AS (
  SELECT r.vendor_id, r.rate_code_id, r.pickup_location_id, r.dropoff_location_id, r.pickup_datetime,
         r.dropoff_datetime, r.store_and_fwd_flag, r.passenger_count, r.trip_distance, r.trip_type, r.fare_amount,
         r.extra, r.mta_tax, r.tip_amount, r.tolls_amount, r.ehail_fee, r.improvement_surcharge, r.total_amount,
         coalesce(r.payment_type, 0) AS payment_type, r.service_type,
         md5(concat_ws('-', coalesce(CAST(r.vendor_id AS VARCHAR), '__null_key_part__'),
                            coalesce(strftime(r.pickup_datetime, '%Y-%m-%d %H:%M:%S'), '__null_key_part__'),
                            coalesce(CAST(r.pickup_location_id AS VARCHAR), '__null_key_part__'),
                            coalesce(r.service_type, '__null_key_part__'))) AS trip_id,
         coalesce(p.description, 'Unknown') AS payment_type_description
  FROM ranked r LEFT JOIN payment_types p ON coalesce(r.payment_type, 0) = p.payment_type
  WHERE r.rn = 1
),
fact AS (
  SELECT e.trip_id, e.vendor_id, e.service_type, e.rate_code_id, e.pickup_location_id,
         pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, e.dropoff_location_id,
         dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, e.pickup_datetime, e.dropoff_datetime,
         e.store_and_fwd_flag, e.passenger_count, e.trip_distance, e.trip_type,
         CAST(date_diff('minute', date_trunc('minute', e.pickup_datetime), date_trunc('minute', e.dropoff_datetime)) AS BIGINT)
           AS trip_duration_minutes,
         e.fare_amount, e.extra, e.mta_tax, e.tip_amount, e.tolls_amount, e.ehail_fee, e.improvement_surcharge,
         e.total_amount, e.payment_type, e.payment_type_description
  FROM enriched e
  LEFT JOIN taxi_zones pz ON e.pickup_location_id = pz.LocationID
  LEFT JOIN taxi_zones dz ON e.dropoff_location_id = dz.LocationID
)
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, payment_type_description,
       CAST(count(*) AS BIGINT) AS trip_count, CAST(sum(fare_amount) AS DECIMAL(38,9)) AS total_fare,
       CAST(round(CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) + 1e-9 * sign(sum(fare_amount)), 2) AS DECIMAL(38,2)) AS avg_fare
FROM fact
WHERE pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY ALL
