WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, purchase, buyer, producer, product) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1),
g AS (SELECT CAST(date_trunc('month', CAST(make_timestamp((c.purchase.order_date - 10800000) * 1000) AS DATE)) AS DATE) AS month, c.purchase.platform_fee.currency_code AS currency_code, count(*) AS sales,
        sum(c.purchase.price.value) AS price_total, sum(c.purchase.platform_fee.total) AS fee_total
      FROM cur c WHERE request_status IN ('APPROVED', 'COMPLETE') AND c.purchase.order_date <> 0 GROUP BY 1, 2)
SELECT *, CASE WHEN price_total <> 0 THEN CAST(fee_total AS DOUBLE) / CAST(price_total AS DOUBLE) END AS effective_rate FROM g
