SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips,
       exp(avg(ln(CASE WHEN fare_amount > 0 THEN fare_amount END))) AS fare_geometric_mean,
       max(fare_amount) - min(fare_amount) AS fare_range,
       stddev_samp(fare_amount) / avg(fare_amount) AS fare_variation,
       count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share
FROM yellow_trips GROUP BY PULocationID
