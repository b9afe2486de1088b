WITH cur AS (
  SELECT purchase.transaction AS transaction,
    arg_max(request_status, (fetched_at, request_status)) AS status,
    arg_max_null(purchase.order_date, (fetched_at, request_status)) AS order_ms,
    arg_max_null(buyer.ucode, (fetched_at, request_status)) AS ucode
  FROM purchases WHERE purchase.transaction IS NOT NULL GROUP BY 1),
paid AS (
  SELECT DISTINCT ucode, CAST(date_trunc('month', make_timestamp((order_ms - 10800000) * 1000)) AS DATE) AS month
  FROM cur WHERE status IN ('APPROVED', 'COMPLETE') AND order_ms IS NOT NULL AND order_ms <> 0 AND ucode IS NOT NULL),
first AS (SELECT ucode, min(month) AS cohort FROM paid GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1),
act AS (
  SELECT f.cohort, CAST(datediff('month', f.cohort, p.month) AS INTEGER) AS "offset", count(DISTINCT p.ucode) AS active
  FROM paid p JOIN first f USING (ucode) GROUP BY 1, 2)
SELECT a.cohort, a."offset", a.active, s.cohort_size, a.active / s.cohort_size AS retention
FROM act a JOIN sizes s USING (cohort)
