SELECT lpep_pickup_datetime, date_trunc('month', lpep_pickup_datetime) AS month_start,
       CAST(year(lpep_pickup_datetime) AS INTEGER) AS year, CAST(month(lpep_pickup_datetime) AS INTEGER) AS month,
       CAST(hour(lpep_pickup_datetime) AS INTEGER) AS hour, CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
       lpep_pickup_datetime + INTERVAL 1 MONTH AS plus_one_month, last_day(lpep_pickup_datetime) AS month_end,
       CAST(date_diff('hour', date_trunc('hour', lpep_pickup_datetime), date_trunc('hour', lpep_dropoff_datetime)) AS BIGINT) AS hours_crossed
FROM green_trips
