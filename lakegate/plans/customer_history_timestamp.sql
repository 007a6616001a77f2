WITH ranked AS (
  SELECT id, first_name, last_name, email, updated_at, snapshot_at,
         row_number() OVER (PARTITION BY id, snapshot_at ORDER BY updated_at DESC NULLS LAST, email DESC NULLS LAST,
                            first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT id, first_name, last_name, email, updated_at, snapshot_at FROM customer_snapshots)
),
src AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
marked AS (
  SELECT *, max(updated_at) OVER (PARTITION BY id ORDER BY snapshot_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prev_max
  FROM src WHERE updated_at IS NOT NULL
),
versions AS (SELECT * FROM marked WHERE prev_max IS NULL OR updated_at > prev_max)
SELECT id, first_name, last_name, email, updated_at,
       md5(concat_ws('|', CAST(id AS VARCHAR), strftime(updated_at, '%Y-%m-%d %H:%M:%S'))) AS scd_id,
       updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       'False' AS is_deleted
FROM versions
