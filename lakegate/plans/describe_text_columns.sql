WITH long AS (
  UNPIVOT (SELECT dispatching_base_num, Affiliated_base_number, filename FROM fhv_trips)
  ON dispatching_base_num, Affiliated_base_number, filename INTO NAME column_name VALUE v
),
freq AS (SELECT column_name, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL)
SELECT column_name, CAST(sum(n) AS BIGINT) AS "count", CAST(count(*) AS BIGINT) AS "unique",
       arg_min(v, (-n, v)) AS top, CAST(max(n) AS BIGINT) AS freq
FROM freq GROUP BY column_name
