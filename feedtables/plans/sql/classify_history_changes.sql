WITH t AS (SELECT * FROM (SELECT purchase.transaction AS tx, request_status,
    row_number() OVER (PARTITION BY purchase.transaction ORDER BY fetched_at DESC, request_status DESC) AS rn
    FROM purchases WHERE purchase.transaction IS NOT NULL AND fetched_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') WHERE rn = 1),
b AS (SELECT * FROM (SELECT purchase.transaction AS tx, request_status,
    row_number() OVER (PARTITION BY purchase.transaction ORDER BY fetched_at DESC, request_status DESC) AS rn
    FROM purchases WHERE purchase.transaction IS NOT NULL AND fetched_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00') WHERE rn = 1)
SELECT b.tx AS transaction, CASE WHEN t.tx IS NULL THEN 'insert' ELSE 'update' END AS change,
  t.request_status AS status_before, b.request_status AS status_after,
  coalesce(t.request_status IS NOT NULL AND t.request_status <> b.request_status, false) AS status_changed
FROM b LEFT JOIN t ON t.tx = b.tx
