SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips, round(coalesce(sum(fare_amount), 0), 6) AS fare_total,
       avg(fare_amount) AS fare_mean, min(fare_amount) AS fare_min, max(fare_amount) AS fare_max
FROM yellow_trips GROUP BY PULocationID
