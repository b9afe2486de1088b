WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, purchase, buyer, producer, product) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1)
SELECT c.buyer.ucode AS buyer_ucode, count(*) AS purchases, count(DISTINCT c.product.id) AS products,
  min(CASE WHEN c.purchase.order_date <> 0 THEN make_timestamp(c.purchase.order_date * 1000) END) AS first_order,
  max(CASE WHEN c.purchase.order_date <> 0 THEN make_timestamp(c.purchase.order_date * 1000) END) AS last_order,
  sum(CASE WHEN c.purchase.price.currency_code = 'BRL' THEN c.purchase.price.value END) AS gross_brl
FROM cur c WHERE request_status IN ('APPROVED', 'COMPLETE') AND c.buyer.ucode IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
