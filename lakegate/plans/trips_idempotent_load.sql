WITH h AS (
  SELECT *, md5(concat(coalesce(VendorID, ''), coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
                       coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''), coalesce(PULocationID, ''),
                       coalesce(DOLocationID, ''), coalesce(CASE WHEN fare_amount = floor(fare_amount) AND abs(fare_amount) < 1e18 THEN CAST(CAST(fare_amount AS BIGINT) AS VARCHAR) ELSE CAST(fare_amount AS VARCHAR) END, ''),
                       coalesce(CASE WHEN trip_distance = floor(trip_distance) AND abs(trip_distance) < 1e18 THEN CAST(CAST(trip_distance AS BIGINT) AS VARCHAR) ELSE CAST(trip_distance AS VARCHAR) END, ''))) AS unique_row_id
  FROM yellow_trips
),
f AS (SELECT unique_row_id, min(filename) AS first_file FROM h GROUP BY 1)
SELECT h.unique_row_id, h.filename, h.VendorID, h.tpep_pickup_datetime, h.PULocationID, h.fare_amount
FROM h JOIN f ON h.unique_row_id = f.unique_row_id AND h.filename = f.first_file
