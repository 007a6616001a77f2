SELECT CAST(position AS INTEGER) AS position, total_amount, lpep_pickup_datetime, PULocationID FROM (
  SELECT *, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, lpep_pickup_datetime ASC NULLS LAST,
         VendorID ASC NULLS LAST, lpep_dropoff_datetime ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
         RatecodeID ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST,
         passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, fare_amount ASC NULLS LAST,
         extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST,
         ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, payment_type ASC NULLS LAST,
         trip_type ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, filename ASC NULLS LAST) AS position
  FROM green_trips) WHERE position > 10 AND position <= 20
