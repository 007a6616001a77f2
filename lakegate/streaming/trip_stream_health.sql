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
per_offset AS (SELECT value, "offset", count(*) AS n FROM trip_messages GROUP BY ALL),
per_value AS (SELECT value, sum(n) AS all_n, arg_min(n, "offset") AS first_n FROM per_offset WHERE value IS NOT NULL GROUP BY value)
SELECT CAST((SELECT count(*) FROM trip_messages) AS BIGINT) AS messages,
       CAST((SELECT count(*) FROM trip_messages) - (SELECT count(*) FROM dec) AS BIGINT) AS malformed,
       CAST((SELECT count(*) FROM trips WHERE pickup_ts IS NULL) AS BIGINT) AS null_pickup,
       CAST((SELECT coalesce(sum(all_n - first_n), 0) FROM per_value) AS BIGINT) AS repeated,
       CAST(0 AS BIGINT) AS late_dropped
