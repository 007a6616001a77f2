SELECT PULocationID, tip_amount, tpep_pickup_datetime, fare_amount, DOLocationID FROM (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY tip_amount DESC NULLS LAST,
         tpep_pickup_datetime ASC NULLS LAST, fare_amount ASC NULLS LAST, VendorID ASC NULLS LAST,
         tpep_dropoff_datetime ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
         RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, DOLocationID ASC NULLS LAST,
         payment_type ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tolls_amount ASC NULLS LAST,
         improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST,
         filename ASC NULLS LAST) AS rn
  FROM yellow_trips) WHERE rn = 1
