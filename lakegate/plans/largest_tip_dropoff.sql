WITH t AS (
  SELECT g.tip_amount, dz.Zone AS dropoff_zone
  FROM green_trips g
  LEFT JOIN taxi_zones dz ON CASE WHEN regexp_full_match(g.DOLocationID, '[+-]?[0-9]+') THEN TRY_CAST(g.DOLocationID AS INTEGER) END = dz.LocationID
  WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND g.lpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
    AND CASE WHEN regexp_full_match(g.PULocationID, '[+-]?[0-9]+') THEN TRY_CAST(g.PULocationID AS INTEGER) END
        IN (SELECT LocationID FROM taxi_zones WHERE Zone = 'Yael North')
)
SELECT tip_amount, dropoff_zone FROM (SELECT NULL) LEFT JOIN (
  SELECT * FROM t ORDER BY tip_amount DESC NULLS LAST, dropoff_zone ASC NULLS LAST LIMIT 1) ON TRUE
