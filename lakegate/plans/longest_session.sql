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
o AS (
  SELECT PULocationID, pickup_ts,
         CASE WHEN lag(pickup_ts) OVER w IS NULL OR pickup_ts - lag(pickup_ts) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END
           AS is_start
  FROM trips WHERE pickup_ts IS NOT NULL
  WINDOW w AS (PARTITION BY PULocationID ORDER BY pickup_ts, "offset")
),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY PULocationID ORDER BY pickup_ts ROWS UNBOUNDED PRECEDING) AS sid FROM o),
s AS (SELECT PULocationID, min(pickup_ts) AS session_start, max(pickup_ts) + INTERVAL 5 MINUTE AS session_end,
             CAST(count(*) AS BIGINT) AS num_trips FROM n GROUP BY PULocationID, sid)
SELECT * FROM s ORDER BY num_trips DESC, session_start, PULocationID NULLS FIRST LIMIT 1
