SELECT filename, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT filename FROM yellow_trips UNION ALL SELECT filename FROM green_trips) GROUP BY ROLLUP (filename)
