WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, purchase, buyer, producer, product) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1)
SELECT c.product.id AS product_id, count(DISTINCT c.buyer.ucode) AS subscribers, count(*) AS charges,
  count(*) FILTER (WHERE request_status IN ('APPROVED', 'COMPLETE')) AS paid_charges,
  max(c.purchase.recurrency_number) AS max_recurrency
FROM cur c WHERE c.purchase.is_subscription GROUP BY 1
