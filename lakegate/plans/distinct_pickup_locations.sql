SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS n FROM yellow_trips
