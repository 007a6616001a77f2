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
),
x AS (SELECT try_strptime(json_extract_string(r, '$.Trip_Pickup_DateTime'), '%Y-%m-%d %H:%M:%S') AS pickup,
             json_extract_string(r, '$.Payment_Type') AS payment_type,
             TRY_CAST(json_extract_string(r, '$.Tip_Amt') AS DOUBLE) AS tip FROM recs)
SELECT CAST(count(*) AS BIGINT) AS total_records, min(pickup) AS start_time, max(pickup) AS end_time,
       count(*) FILTER (WHERE payment_type = 'Credit') * 100.0 / count(*) AS credit_card_percentage, sum(tip) AS total_tips
FROM x
