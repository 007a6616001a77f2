WITH c AS (
  SELECT CASE WHEN regexp_full_match(PULocationID, '[+-]?[0-9]+') THEN TRY_CAST(PULocationID AS INTEGER) END AS LocationID,
         CAST(count(*) AS BIGINT) AS trips
  FROM green_trips GROUP BY 1
)
SELECT c.LocationID AS LocationID_x, z.LocationID AS LocationID_y, c.trips, z.Zone
FROM c FULL OUTER JOIN taxi_zones z ON c.LocationID = z.LocationID
