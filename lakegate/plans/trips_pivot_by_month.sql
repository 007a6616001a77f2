WITH t AS (
  SELECT z.Borough AS borough, strftime(y.tpep_pickup_datetime, '%Y-%m') AS m
  FROM yellow_trips y
  LEFT JOIN taxi_zones z ON CASE WHEN regexp_full_match(y.PULocationID, '[+-]?[0-9]+') THEN TRY_CAST(y.PULocationID AS INTEGER) END = z.LocationID
  WHERE strftime(y.tpep_pickup_datetime, '%Y-%m') IN ('2024-01', '2024-02', '2024-03')
)
SELECT borough, CAST(count(*) FILTER (WHERE m = '2024-01') AS BIGINT) AS m_2024_01,
       CAST(count(*) FILTER (WHERE m = '2024-02') AS BIGINT) AS m_2024_02,
       CAST(count(*) FILTER (WHERE m = '2024-03') AS BIGINT) AS m_2024_03
FROM t GROUP BY borough
