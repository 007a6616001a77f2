SELECT fare_amount, fare_amount - (SELECT avg(fare_amount) FROM green_trips) AS centred FROM green_trips
