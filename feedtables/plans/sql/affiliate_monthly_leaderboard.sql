WITH cur AS (
  SELECT purchase.transaction AS transaction,
    arg_max(request_status, (fetched_at, request_status)) AS status,
    arg_max_null(purchase.order_date, (fetched_at, request_status)) AS order_ms
  FROM purchases WHERE purchase.transaction IS NOT NULL GROUP BY 1),
paid AS (
  SELECT transaction, CAST(date_trunc('month', make_timestamp((order_ms - 10800000) * 1000)) AS DATE) AS month
  FROM cur WHERE status IN ('APPROVED', 'COMPLETE') AND order_ms IS NOT NULL AND order_ms <> 0),
lists AS (
  SELECT transaction, arg_max(commissions, (fetched_at, request_status)) AS commissions
  FROM commission_lists GROUP BY 1),
entries AS (
  SELECT p.month, p.transaction, unnest(l.commissions) AS e FROM paid p JOIN lists l USING (transaction)),
per AS (
  SELECT month, e.user.ucode AS ucode, sum(coalesce(e.commission.value, 0)) AS total, count(DISTINCT transaction) AS sales
  FROM entries WHERE e.source = 'AFFILIATE' AND e.commission.currency_code = 'BRL' AND e.user.ucode IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total DESC, ucode) AS INTEGER) AS rank, ucode, total, sales FROM per)
SELECT * FROM ranked WHERE rank <= 10
