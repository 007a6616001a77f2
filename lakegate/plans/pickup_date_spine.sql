WITH spine AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips FROM yellow_trips GROUP BY 1)
SELECT s.day, CAST(coalesce(c.trips, 0) AS BIGINT) AS trips FROM spine s LEFT JOIN c USING (day)
