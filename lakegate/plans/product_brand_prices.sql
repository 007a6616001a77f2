WITH p AS (
  SELECT json_extract(CAST(body AS JSON), '$.products[' || i || ']') AS item
  FROM api_responses, range(0, 100000) t(i)
  WHERE source = 'products' AND status_code = 200 AND json_valid(body)
    AND i < coalesce(json_array_length(json_extract(CAST(body AS JSON), '$.products')), 0)
)
SELECT coalesce(json_extract_string(item, '$.brand'), 'N/A') AS brand,
       round(avg(TRY_CAST(json_extract_string(item, '$.price') AS DOUBLE)), 2) AS average_price
FROM p GROUP BY 1
