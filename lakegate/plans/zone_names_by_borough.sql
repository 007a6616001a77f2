WITH ranked AS (
  SELECT Borough, Zone, row_number() OVER (PARTITION BY Borough ORDER BY Zone) AS r
  FROM taxi_zones WHERE Zone IS NOT NULL
)
SELECT b.Borough, z.zones, b.n_zones
FROM (SELECT Borough, CAST(count(Zone) AS BIGINT) AS n_zones FROM taxi_zones GROUP BY Borough) b
LEFT JOIN (SELECT Borough, string_agg(Zone, ', ' ORDER BY r) AS zones FROM ranked WHERE r <= 5 GROUP BY Borough) z
  ON b.Borough IS NOT DISTINCT FROM z.Borough
