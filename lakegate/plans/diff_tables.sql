WITH snaps AS (SELECT DISTINCT snapshot_at FROM customer_snapshots),
r AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at DESC) AS age FROM snaps),
a AS (SELECT id, first_name, last_name, email FROM customer_snapshots JOIN r USING (snapshot_at) WHERE age = 1),
e AS (SELECT id, first_name, last_name, email FROM customer_snapshots JOIN r USING (snapshot_at) WHERE age = 2)
SELECT 'actual' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM e)
UNION ALL
SELECT 'expected' AS side, * FROM (SELECT * FROM e EXCEPT ALL SELECT * FROM a)
