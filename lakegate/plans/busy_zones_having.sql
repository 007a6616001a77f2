SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips, sum(fare_amount) AS fare_sum,
       avg(fare_amount) AS fare_avg, min(fare_amount) AS fare_min, max(fare_amount) AS fare_max
FROM yellow_trips
GROUP BY PULocationID
HAVING count(*) > (SELECT floor(count(*) / 1600) FROM yellow_trips)
