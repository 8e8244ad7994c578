WITH kept AS (
  SELECT * FROM product_list_log a
  WHERE action = 'add' AND NOT EXISTS (
    SELECT 1 FROM product_list_log r
    WHERE r.action = 'remove' AND r.list_name = a.list_name AND r.product_id = a.product_id
      AND (r.ts > a.ts OR (r.ts = a.ts AND r.event_id > a.event_id)))
)
SELECT list_name, user_id, product_id, count(*) AS entries, max(ts) AS last_added,
  (SELECT min(name) FROM products p WHERE p.product_id = kept.product_id) AS name
FROM kept GROUP BY list_name, user_id, product_id
