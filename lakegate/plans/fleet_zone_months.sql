WITH fact AS (
    SELECT DISTINCT ON (vendor_id, pickup_datetime, pickup_location_id, service_type) *
    FROM (
        SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
               CAST(PULocationID AS INTEGER) AS pickup_location_id, 'Yellow' AS service_type
        FROM yellow_trips WHERE VendorID IS NOT NULL
        UNION ALL
        SELECT CAST(VendorID AS INTEGER), lpep_pickup_datetime, CAST(PULocationID AS INTEGER), 'Green'
        FROM green_trips WHERE VendorID IS NOT NULL
    )
), hired AS (
    SELECT try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
           CAST(round(PUlocationID) AS INTEGER) AS pickup_location_id
    FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
), trips AS (
    SELECT pickup_location_id, pickup_datetime, service_type FROM fact
    UNION ALL
    SELECT pickup_location_id, pickup_datetime, 'FHV' FROM hired
), counted AS (
    SELECT coalesce(Zone, 'Unknown Zone') AS pickup_zone, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
           service_type, count(*) AS trips
    FROM trips LEFT JOIN taxi_zones ON pickup_location_id = LocationID
    WHERE year(pickup_datetime) = 2024
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_zone, pickup_month) AS share
FROM counted
