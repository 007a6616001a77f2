WITH s AS (
  SELECT response_id, fetched_at, json_extract(CAST(body AS JSON), '$.states') AS states FROM api_responses
  WHERE source = 'flights' AND status_code = 200 AND json_valid(body)
),
e AS (
  SELECT response_id, fetched_at, pos, json_extract(states, '$[' || pos || ']') AS st
  FROM s, range(0, 20) t(pos)
  WHERE json_type(states) = 'ARRAY' AND pos < json_array_length(states)
)
SELECT response_id, CAST(pos AS INTEGER) AS position, json_extract_string(st, '$[0]') AS icao24,
       CASE WHEN json_extract_string(st, '$[1]') IS NULL OR json_extract_string(st, '$[1]') = '' THEN 'NONE'
            ELSE regexp_replace(json_extract_string(st, '$[1]'), '^\s+|\s+$', '', 'g') END AS callsign,
       json_extract_string(st, '$[2]') AS origin_country,
       CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS timestamp,
       TRY_CAST(json_extract_string(st, '$[6]') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(st, '$[5]') AS DOUBLE) AS longitude,
       coalesce(TRY_CAST(json_extract_string(st, '$[9]') AS DOUBLE), 0.0) AS velocity
FROM e WHERE json_extract_string(st, '$[5]') IS NOT NULL AND json_extract_string(st, '$[6]') IS NOT NULL
