WITH s AS (
  SELECT response_id, json_extract(CAST(body AS JSON), '$.states') AS states FROM api_responses
  WHERE source = 'flights' AND json_valid(body)
),
e AS (
  SELECT response_id, pos, json_extract(states, '$[' || pos || ']') AS st
  FROM s, range(0, 100000) t(pos)
  WHERE json_type(states) = 'ARRAY' AND pos < json_array_length(states)
),
c AS (
  SELECT response_id, CAST(pos AS INTEGER) AS position,
         [TRY_CAST(json_extract_string(st, '$[5]') AS DOUBLE), TRY_CAST(json_extract_string(st, '$[6]') AS DOUBLE)] AS coords,
         [json_extract_string(st, '$[0]'), json_extract_string(st, '$[1]')] AS ids,
         TRY_CAST(json_extract_string(st, '$[7]') AS DOUBLE) AS alt
  FROM e
)
SELECT response_id, position, coords, list_append(coords, alt) AS coords_alt, ids, list_concat(ids, ['x']) AS both,
       CAST([] AS VARCHAR[]) AS empty
FROM c
