WITH long AS (
  UNPIVOT (SELECT trip_distance, fare_amount, tip_amount, total_amount FROM yellow_trips)
  ON trip_distance, fare_amount, tip_amount, total_amount INTO NAME column_name VALUE value
)
UNPIVOT (
  SELECT column_name, CAST(count(value) AS DOUBLE) AS "count", avg(value) AS mean, stddev_samp(value) AS std,
         min(value) AS "min", quantile_cont(value, 0.25) AS "25%", quantile_cont(value, 0.5) AS "50%",
         quantile_cont(value, 0.75) AS "75%", max(value) AS "max"
  FROM long GROUP BY column_name
) ON "count", mean, std, "min", "25%", "50%", "75%", "max" INTO NAME statistic VALUE value
