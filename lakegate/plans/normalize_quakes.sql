WITH f AS (
  SELECT response_id, fetched_at, pos, json_extract(json_extract(CAST(body AS JSON), '$.features'), '$[' || pos || ']') AS ft
  FROM api_responses, range(0, 100000) t(pos)
  WHERE source = 'quakes' AND status_code = 200 AND json_valid(body)
    AND pos < coalesce(json_array_length(json_extract(CAST(body AS JSON), '$.features')), 0)
),
c AS (
  SELECT response_id, fetched_at, pos, json_extract_string(ft, '$.id') AS id,
         TRY_CAST(json_extract_string(ft, '$.properties.time') AS BIGINT) AS t_ms,
         coalesce(TRY_CAST(json_extract_string(ft, '$.properties.mag') AS DOUBLE), 0.0) AS mag,
         CASE WHEN list_contains(json_keys(json_extract(ft, '$.properties')), 'place')
              THEN json_extract_string(ft, '$.properties.place') ELSE 'Unknown' END AS place,
         CAST(json_extract(ft, '$.geometry.coordinates') AS DOUBLE[]) AS coords
  FROM f
),
k AS (SELECT * FROM c WHERE id IS NOT NULL AND id <> '' AND t_ms IS NOT NULL AND len(coords) >= 3)
SELECT id, arg_min(response_id, (fetched_at, response_id, pos)) AS response_id,
       arg_min(mag, (fetched_at, response_id, pos)) AS mag, arg_min(place, (fetched_at, response_id, pos)) AS place,
       CAST(floor(arg_min(t_ms, (fetched_at, response_id, pos)) / 1000) AS BIGINT) AS timestamp,
       arg_min(coords[1], (fetched_at, response_id, pos)) AS lon, arg_min(coords[2], (fetched_at, response_id, pos)) AS lat,
       arg_min(coords[3], (fetched_at, response_id, pos)) AS depth
FROM k GROUP BY id
