SELECT PULocationID, 'both' AS side FROM (SELECT PULocationID FROM yellow_trips INTERSECT SELECT PULocationID FROM green_trips)
UNION ALL
SELECT PULocationID, 'yellow_only' FROM (SELECT PULocationID FROM yellow_trips EXCEPT SELECT PULocationID FROM green_trips)
