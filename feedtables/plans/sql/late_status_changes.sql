WITH r AS (
  SELECT purchase.transaction AS transaction, fetched_at, request_status,
    row_number() OVER (PARTITION BY purchase.transaction ORDER BY fetched_at, request_status) AS i
  FROM purchases WHERE purchase.transaction IS NOT NULL),
cur AS (
  SELECT transaction, arg_max(request_status, (fetched_at, request_status)) AS current_status,
    arg_min(request_status, (fetched_at, request_status)) AS first_status,
    arg_max_null(purchase.order_date, (fetched_at, request_status)) AS order_ms
  FROM (SELECT purchase.transaction AS transaction, * FROM purchases WHERE purchase.transaction IS NOT NULL) GROUP BY 1),
other AS (
  SELECT r.transaction, max(r.i) AS last_other FROM r JOIN cur USING (transaction)
  WHERE r.request_status <> cur.current_status GROUP BY 1),
changed AS (
  SELECT r.transaction, min(r.fetched_at) AS changed_at FROM r JOIN cur USING (transaction)
  LEFT JOIN other USING (transaction) WHERE r.i > coalesce(other.last_other, 0) GROUP BY 1),
j AS (
  SELECT cur.transaction, first_status, current_status,
    CAST(timezone('UTC', make_timestamp(order_ms * 1000)) AS TIMESTAMP) AS order_time,
    CAST(timezone('UTC', changed_at) AS TIMESTAMP) AS changed_at
  FROM cur JOIN changed USING (transaction) WHERE order_ms IS NOT NULL AND order_ms <> 0)
SELECT transaction, first_status, current_status, order_time, changed_at,
  CAST(floor((epoch_us(changed_at) - epoch_us(order_time)) / 86400000000) AS INTEGER) AS days_after_order
FROM j WHERE first_status <> current_status AND floor((epoch_us(changed_at) - epoch_us(order_time)) / 86400000000) > 30
