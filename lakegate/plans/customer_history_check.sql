WITH ranked AS (
  SELECT id, first_name, last_name, email, updated_at, snapshot_at,
         row_number() OVER (PARTITION BY id, snapshot_at ORDER BY updated_at DESC NULLS LAST, email DESC NULLS LAST,
                            first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT id, first_name, last_name, email, updated_at, snapshot_at FROM customer_snapshots)
),
src AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
marked AS (
  SELECT *, lag(snapshot_at) OVER w AS prev_run,
         (first_name IS DISTINCT FROM lag(first_name) OVER w) OR (last_name IS DISTINCT FROM lag(last_name) OVER w)
           OR (email IS DISTINCT FROM lag(email) OVER w) AS changed
  FROM src WINDOW w AS (PARTITION BY id ORDER BY snapshot_at)
),
versions AS (SELECT * FROM marked WHERE prev_run IS NULL OR changed)
SELECT id, first_name, last_name, email, updated_at,
       md5(concat_ws('|', CAST(id AS VARCHAR), strftime(snapshot_at, '%Y-%m-%d %H:%M:%S'))) AS scd_id,
       snapshot_at AS valid_from, lead(snapshot_at) OVER (PARTITION BY id ORDER BY snapshot_at) AS valid_to,
       'False' AS is_deleted
FROM versions
