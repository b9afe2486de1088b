WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, purchase, buyer, producer, product) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1)
SELECT request_status AS purchase_status, c.purchase.price.currency_code AS total_value_currency_code,
  sum(c.purchase.price.value) AS total_value_value, count(*) AS total_items
FROM cur c
WHERE c.purchase.order_date <> 0 AND year(make_timestamp(c.purchase.order_date * 1000)) = 2026
GROUP BY 1, 2
