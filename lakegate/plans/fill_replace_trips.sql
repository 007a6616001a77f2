SELECT coalesce(passenger_count, 0) AS passenger_count, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
       CASE WHEN RatecodeID = '99' THEN '1' ELSE RatecodeID END AS RatecodeID
FROM green_trips
