WITH q AS (
  SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM api_responses
  WHERE source = 'quotes'
),
k AS (
  SELECT *, json_extract(j, '$."Global Quote"') AS gq FROM q
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND NOT list_has_any(json_keys(j), ['Note', 'Information', 'Error Message'])
)
SELECT response_id, json_extract_string(gq, '$."01. symbol"') AS symbol,
       TRY_CAST(json_extract_string(gq, '$."05. price"') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(gq, '$."06. volume"') AS BIGINT) AS volume,
       CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS timestamp,
       json_extract_string(gq, '$."10. change percent"') AS change_percent
FROM k WHERE json_type(gq) = 'OBJECT' AND json_extract_string(gq, '$."01. symbol"') IS NOT NULL
