WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts, value,
         regexp_replace(value, '("(?:[^"\\]|\\.)*")|[ \t\n\r]+', '\1', 'g') AS compact,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM feed_messages
),
e AS (
  SELECT *,
         j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_object,
         json_type(json_extract(j, '$.sourceTopic')) AS topic_type,
         json_extract_string(j, '$.sourceTopic') AS source_topic_text,
         json_extract(j, '$.payload') AS payload
  FROM m
),
p AS (
  SELECT *,
         is_object AND topic_type = 'VARCHAR' AND NOT regexp_full_match(source_topic_text, '[\x00-\x20]*')
           AND payload IS NOT NULL AND json_type(payload) <> 'NULL' AS envelope_ok,
         CASE WHEN json_type(payload) = 'OBJECT' THEN json_keys(payload) END AS keys
  FROM e
),
c AS (
  SELECT *,
         CASE WHEN NOT envelope_ok THEN NULL
              WHEN list_has_all(keys, ['id', 'mag', 'place', 'timestamp', 'lon', 'lat', 'depth']) THEN 'geo'
              WHEN list_has_all(keys, ['symbol', 'price', 'timestamp']) THEN 'finance'
              WHEN list_has_all(keys, ['icao24', 'timestamp']) THEN 'aviation' END AS cls
  FROM p
),
t AS (
  SELECT *,
         json_extract_string(payload, '$.id') AS g_id,
         TRY_CAST(json_extract_string(payload, '$.timestamp') AS BIGINT) AS ts,
         TRY_CAST(json_extract_string(payload, '$.mag') AS DOUBLE) AS g_mag,
         TRY_CAST(json_extract_string(payload, '$.depth') AS DOUBLE) AS g_depth,
         TRY_CAST(json_extract_string(payload, '$.lat') AS DOUBLE) AS g_lat,
         TRY_CAST(json_extract_string(payload, '$.lon') AS DOUBLE) AS g_lon,
         json_extract_string(payload, '$.symbol') AS f_symbol,
         TRY_CAST(json_extract_string(payload, '$.price') AS DOUBLE) AS f_price,
         TRY_CAST(json_extract_string(payload, '$.volume') AS BIGINT) AS f_volume,
         json_extract_string(payload, '$.change_percent') AS f_change_percent,
         json_extract_string(payload, '$.place') AS g_place,
         json_extract_string(payload, '$.callsign') AS a_callsign,
         json_extract_string(payload, '$.origin_country') AS a_country,
         TRY_CAST(json_extract_string(payload, '$.velocity') AS DOUBLE) AS a_velocity,
         json_extract_string(payload, '$.icao24') AS a_icao24,
         TRY_CAST(json_extract_string(payload, '$.latitude') AS DOUBLE) AS a_lat,
         TRY_CAST(json_extract_string(payload, '$.longitude') AS DOUBLE) AS a_lon
  FROM c
),
r AS (
  SELECT *,
         CASE cls
           WHEN 'geo' THEN CASE
             WHEN g_id IS NULL OR regexp_full_match(g_id, '[\x00-\x20]*') THEN 'Missing or blank id'
             WHEN ts IS NULL THEN 'Missing timestamp'
             WHEN g_mag IS NULL THEN 'Missing mag'
             WHEN g_depth IS NULL THEN 'Missing depth'
             WHEN g_lat IS NULL THEN 'Missing lat'
             WHEN g_lon IS NULL THEN 'Missing lon'
             WHEN g_lat < -90 OR g_lat > 90 THEN 'Latitude out of range'
             WHEN g_lon < -180 OR g_lon > 180 THEN 'Longitude out of range' END
           WHEN 'finance' THEN CASE
             WHEN f_symbol IS NULL OR regexp_full_match(f_symbol, '[\x00-\x20]*') THEN 'Missing symbol'
             WHEN f_price IS NULL THEN 'Missing price'
             WHEN f_price <= 0 THEN 'Invalid price'
             WHEN ts IS NULL THEN 'Missing timestamp' END
           WHEN 'aviation' THEN CASE
             WHEN a_icao24 IS NULL OR regexp_full_match(a_icao24, '[\x00-\x20]*') THEN 'Missing or blank icao24'
             WHEN ts IS NULL THEN 'Missing timestamp'
             WHEN a_lat < -90 OR a_lat > 90 THEN 'Latitude out of range'
             WHEN a_lon < -180 OR a_lon > 180 THEN 'Longitude out of range' END
         END AS reason
  FROM t
),
dead AS (
  SELECT *,
         CASE WHEN NOT envelope_ok THEN 'PARSE' WHEN cls IS NULL THEN 'CLASSIFY' ELSE 'VALIDATE' END AS error_stage,
         CASE WHEN NOT envelope_ok THEN 'PARSE_ERROR' WHEN cls IS NULL THEN 'UNKNOWN_TYPE' ELSE 'VALIDATION_ERROR' END AS error_type,
         CASE WHEN NOT is_object THEN 'Malformed JSON' WHEN NOT envelope_ok THEN 'Missing sourceTopic or payload'
              WHEN cls IS NULL THEN 'Unable to classify message' ELSE reason END AS error_reason,
         CASE WHEN envelope_ok THEN source_topic_text ELSE 'unknown' END AS source_topic,
         CASE WHEN envelope_ok AND cls IS NOT NULL THEN cls ELSE 'unknown' END AS record_type,
         CASE WHEN NOT envelope_ok THEN value
              ELSE regexp_extract(compact, '"payload":(\{(?:"(?:[^"\\]|\\.)*"|[^{}\[\]"]|\{(?:"(?:[^"\\]|\\.)*"|[^{}\[\]"])*\}|\[(?:"(?:[^"\\]|\\.)*"|[^{}\[\]"])*\])*\})', 1) END AS raw_payload,
         row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY value) AS copy_no
  FROM r WHERE NOT envelope_ok OR cls IS NULL OR reason IS NOT NULL
),
letters AS (
  SELECT md5(concat_ws('|', 'dlq', topic, CAST("partition" AS VARCHAR), CAST("offset" AS VARCHAR), CAST(copy_no AS VARCHAR))) AS dlq_id,
         topic, "partition", "offset", source_topic, record_type, error_stage, error_type, error_reason,
         CASE WHEN error_type = 'UNKNOWN_TYPE' THEN 'MANUAL_REVIEW' ELSE 'PERMANENT' END AS error_classification,
         raw_payload,
         sha256(source_topic || '|' || record_type || '|' || coalesce(raw_payload, 'null')) AS idempotency_key,
         CASE WHEN error_type = 'UNKNOWN_TYPE' THEN 'MANUAL_REVIEW' ELSE 'FAILED_PERMANENT' END AS status,
         0 AS retry_count, 2 AS max_retries, CAST(NULL AS BIGINT) AS next_retry_at, CAST(1760054400000 AS BIGINT) AS failed_at,
         CAST(NULL AS BIGINT) AS last_retried_at
  FROM dead
)
SELECT * FROM letters
