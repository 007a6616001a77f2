WITH numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY filename ASC NULLS FIRST, lpep_pickup_datetime ASC NULLS FIRST, VendorID ASC NULLS FIRST, lpep_dropoff_datetime ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, RatecodeID ASC NULLS FIRST, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST, passenger_count ASC NULLS FIRST, trip_distance ASC NULLS FIRST, fare_amount ASC NULLS FIRST, extra ASC NULLS FIRST, mta_tax ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST, ehail_fee ASC NULLS FIRST, improvement_surcharge ASC NULLS FIRST, total_amount ASC NULLS FIRST, payment_type ASC NULLS FIRST, trip_type ASC NULLS FIRST, congestion_surcharge ASC NULLS FIRST) AS BIGINT) AS row_no, extra, mta_tax, tolls_amount, ehail_fee,
         improvement_surcharge, congestion_surcharge
  FROM green_trips
)
SELECT row_no, fee, amount FROM numbered
UNPIVOT INCLUDE NULLS (amount FOR fee IN (extra, mta_tax, tolls_amount, ehail_fee, improvement_surcharge, congestion_surcharge))
