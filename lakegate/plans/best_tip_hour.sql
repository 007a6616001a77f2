WITH dec AS (
  SELECT "offset", CAST(regexp_replace(value, '(:\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS JSON) AS j
  FROM trip_messages
  WHERE value IS NOT NULL AND json_valid(regexp_replace(value, '(:\s*)NaN(\s*[,}\]])', '\1null\2', 'g'))
    AND json_type(CAST(regexp_replace(value, '(:\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS JSON)) = 'OBJECT'
),
trips AS (
  SELECT "offset",
         try_strptime(json_extract_string(j, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') AS pickup_ts,
         try_strptime(json_extract_string(j, '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') AS dropoff_ts,
         TRY_CAST(json_extract_string(j, '$.PULocationID') AS INTEGER) AS PULocationID,
         TRY_CAST(json_extract_string(j, '$.DOLocationID') AS INTEGER) AS DOLocationID,
         CAST(TRY_CAST(json_extract_string(j, '$.passenger_count') AS DOUBLE) AS INTEGER) AS passenger_count,
         TRY_CAST(json_extract_string(j, '$.trip_distance') AS DOUBLE) AS trip_distance,
         TRY_CAST(json_extract_string(j, '$.tip_amount') AS DOUBLE) AS tip_amount,
         TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) AS total_amount
  FROM dec
),
w AS (SELECT date_trunc('hour', pickup_ts) AS window_start, sum(tip_amount) AS total_tip
      FROM trips WHERE pickup_ts IS NOT NULL GROUP BY 1)
SELECT window_start, total_tip FROM w WHERE total_tip IS NOT NULL ORDER BY total_tip DESC, window_start LIMIT 1
