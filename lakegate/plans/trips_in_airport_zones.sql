SELECT filename, tpep_pickup_datetime, PULocationID, total_amount FROM yellow_trips
WHERE CASE WHEN regexp_full_match(PULocationID, '[+-]?[0-9]+') THEN TRY_CAST(PULocationID AS INTEGER) END
      IN (SELECT LocationID FROM taxi_zones WHERE service_zone IN ('Airports', 'EWR'))
