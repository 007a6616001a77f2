WITH ranked AS (
  SELECT id, first_name, last_name, email, updated_at, snapshot_at,
         row_number() OVER (PARTITION BY id, snapshot_at ORDER BY updated_at DESC NULLS LAST, email DESC NULLS LAST,
                            first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT id, first_name, last_name, email, updated_at, snapshot_at FROM customer_snapshots)
),
src AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
runs AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS run FROM (SELECT DISTINCT snapshot_at FROM customer_snapshots)),
rows AS (
  SELECT s.*, r.run,
         lag(r.run) OVER w AS prev_run, lead(r.run) OVER w AS next_run,
         (s.first_name IS DISTINCT FROM lag(s.first_name) OVER w) OR (s.last_name IS DISTINCT FROM lag(s.last_name) OVER w)
           OR (s.email IS DISTINCT FROM lag(s.email) OVER w) AS changed
  FROM src s JOIN runs r USING (snapshot_at)
  WINDOW w AS (PARTITION BY s.id ORDER BY r.run)
),
versions AS (
  SELECT id, first_name, last_name, email, updated_at, snapshot_at AS vf, 'False' AS is_deleted FROM rows
  WHERE prev_run IS NULL OR changed OR prev_run + 1 < run
),
tombs AS (
  SELECT x.id, x.first_name, x.last_name, x.email, x.updated_at, n.snapshot_at AS vf, 'True' AS is_deleted
  FROM rows x JOIN runs n ON n.run = x.run + 1
  WHERE (x.next_run IS NULL AND x.run < (SELECT max(run) FROM runs)) OR (x.next_run > x.run + 1)
),
ev AS (SELECT * FROM versions UNION ALL SELECT * FROM tombs)
SELECT id, first_name, last_name, email, updated_at,
       md5(concat_ws('|', CAST(id AS VARCHAR), strftime(vf, '%Y-%m-%d %H:%M:%S'))) AS scd_id,
       vf AS valid_from, lead(vf) OVER (PARTITION BY id ORDER BY vf) AS valid_to, is_deleted
FROM ev
