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
valid AS (
  SELECT *, sha256(cls || '|' || cls || '|' || regexp_extract(compact, '"payload":(\{(?:"(?:[^"\\]|\\.)*"|[^{}\[\]"]|\{(?:"(?:[^"\\]|\\.)*"|[^{}\[\]"])*\}|\[(?:"(?:[^"\\]|\\.)*"|[^{}\[\]"])*\])*\})', 1)) AS idempotency_key
  FROM r WHERE envelope_ok AND cls IS NOT NULL AND reason IS NULL
),
kept AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY cls, idempotency_key ORDER BY broker_ts, "partition", "offset", topic) = 1
),
stg_geo AS (
  SELECT g_id AS event_id, make_timestamp(ts * 1000000) AS event_timestamp, 'geo' AS source_type, 'earthquake' AS event_type,
         g_place AS entity_name, g_place AS location_name, NULL AS flight_id, NULL AS callsign, NULL AS origin_country,
         CAST(NULL AS DOUBLE) AS velocity, NULL AS symbol, CAST(NULL AS DOUBLE) AS price, CAST(NULL AS BIGINT) AS volume,
         NULL AS change_percent, g_mag AS magnitude, g_depth AS depth, g_lat AS latitude, g_lon AS longitude
  FROM kept WHERE cls = 'geo' AND g_id IS NOT NULL
),
stg_aviation AS (
  SELECT md5(concat_ws('|', coalesce(a_icao24, ''), coalesce(CAST(ts AS VARCHAR), ''), coalesce(a_callsign, ''))) AS event_id,
         make_timestamp(ts * 1000000) AS event_timestamp, 'aviation', 'flight_position', a_callsign, a_country,
         a_icao24, a_callsign, a_country, a_velocity, NULL, NULL, NULL, NULL, NULL, NULL, a_lat, a_lon
  FROM kept WHERE cls = 'aviation'
),
stg_finance AS (
  SELECT md5(concat_ws('|', coalesce(f_symbol, ''), coalesce(CAST(ts AS VARCHAR), ''),
                            coalesce(CAST(TRY_CAST(f_price AS DECIMAL(38,9)) AS VARCHAR), ''))) AS event_id,
         make_timestamp(ts * 1000000) AS event_timestamp, 'finance', 'price_update', f_symbol, NULL,
         NULL, NULL, NULL, NULL, f_symbol, f_price, f_volume, f_change_percent, NULL, NULL, NULL, NULL
  FROM kept WHERE cls = 'finance'
),
u AS (SELECT * FROM stg_geo UNION ALL SELECT * FROM stg_aviation UNION ALL SELECT * FROM stg_finance),
unified AS (
  SELECT event_id, event_timestamp, CAST(event_timestamp AS DATE) AS event_date, CAST(hour(event_timestamp) AS BIGINT) AS event_hour,
         source_type, event_type, entity_name, location_name, flight_id, callsign, origin_country, velocity, symbol, price,
         volume, change_percent, magnitude, depth, latitude, longitude
  FROM u
)
SELECT event_date, date_trunc('hour', event_timestamp) AS event_hour_ts, source_type, CAST(count(*) AS BIGINT) AS event_count
FROM unified GROUP BY ALL
