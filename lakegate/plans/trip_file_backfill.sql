SELECT regexp_extract(filename, '^([a-z]+)_tripdata_', 1) AS service_type, filename,
       regexp_extract(filename, '(\d{4}-\d{2})', 1) AS file_month, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT filename FROM green_trips UNION ALL SELECT filename FROM yellow_trips UNION ALL SELECT filename FROM fhv_trips)
GROUP BY ALL
