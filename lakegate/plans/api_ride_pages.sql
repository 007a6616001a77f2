WITH p AS (
  SELECT run_id, page, body, json_array_length(CAST(body AS JSON)) AS len,
         json_extract_string(CAST(body AS JSON), '$[0].Trip_Pickup_DateTime') AS first
  FROM api_responses WHERE source = 'rides' AND json_valid(body)
),
h AS (SELECT *, lag(first) OVER (PARTITION BY run_id ORDER BY page) AS prev FROM p),
stop AS (SELECT run_id, min(page) AS stop_page FROM h WHERE len = 0 OR (prev IS NOT NULL AND first = prev) GROUP BY run_id),
kept AS (SELECT p.* FROM p LEFT JOIN stop USING (run_id) WHERE stop_page IS NULL OR page < stop_page),
recs AS (
  SELECT run_id, page, pos, json_extract(CAST(body AS JSON), '$[' || pos || ']') AS r
  FROM kept, range(0, 100000) t(pos) WHERE pos < len
)
SELECT run_id, page, CAST(pos AS INTEGER) AS position,
       json_extract_string(r, '$.Trip_Pickup_DateTime') AS trip_pickup_date_time,
       json_extract_string(r, '$.Trip_Dropoff_DateTime') AS trip_dropoff_date_time,
       json_extract_string(r, '$.Payment_Type') AS payment_type, TRY_CAST(json_extract_string(r, '$.Tip_Amt') AS DOUBLE) AS tip_amt,
       TRY_CAST(json_extract_string(r, '$.Total_Amt') AS DOUBLE) AS total_amt,
       TRY_CAST(json_extract_string(r, '$.Passenger_Count') AS BIGINT) AS passenger_count,
       TRY_CAST(json_extract_string(r, '$.Trip_Distance') AS DOUBLE) AS trip_distance,
       json_extract_string(r, '$.vendor_name') AS vendor_name,
       CASE WHEN json_type(json_extract(r, '$.Passenger')) = 'NULL' THEN NULL ELSE CAST(json_extract(r, '$.Passenger') AS VARCHAR) END AS passenger
FROM recs
