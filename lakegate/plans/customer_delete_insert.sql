WITH f AS (SELECT * FROM customer_snapshots WHERE snapshot_at = (SELECT min(snapshot_at) FROM customer_snapshots)),
l AS (SELECT * FROM customer_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM customer_snapshots))
SELECT id, first_name, last_name, email, updated_at FROM f WHERE id NOT IN (SELECT id FROM l WHERE id IS NOT NULL)
UNION ALL
SELECT id, first_name, last_name, email, updated_at FROM l
