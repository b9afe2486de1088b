WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, purchase, buyer, producer, product) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1),
g AS (SELECT CAST(date_trunc('month', CAST(make_timestamp((c.purchase.order_date - 10800000) * 1000) AS DATE)) AS DATE) AS month, c.purchase.payment.type AS payment_type, count(*) AS sales,
        count(*) FILTER (WHERE request_status IN ('APPROVED', 'COMPLETE')) AS paid_sales
      FROM cur c WHERE c.purchase.order_date <> 0 GROUP BY 1, 2)
SELECT *, sales / sum(sales) OVER (PARTITION BY month) AS share FROM g
