WITH s AS (SELECT k FROM range(1, (SELECT max(passenger_count) FROM yellow_trips) + 1) t(k)),
c AS (SELECT passenger_count AS k, count(*) AS trips FROM yellow_trips GROUP BY 1)
SELECT CAST(s.k AS BIGINT) AS k, CAST(coalesce(c.trips, 0) AS BIGINT) AS trips FROM s LEFT JOIN c ON s.k = c.k
