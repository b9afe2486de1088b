-- the current sale is the newest extract; extracts tied in full are settled like the job: the greatest
-- of the fields it reads wins, NULL lowest (each IS NOT NULL marker puts NULL below any value)
WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, 
      p.purchase.payment IS NOT NULL DESC, p.purchase.payment.installments_number DESC NULLS LAST, p.product.id DESC NULLS LAST) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1),
g AS (SELECT c.product.id AS product_id, c.purchase.payment.installments_number AS installments, count(*) AS sales
      FROM cur c WHERE request_status IN ('APPROVED', 'COMPLETE') GROUP BY 1, 2)
SELECT *, sales / sum(sales) OVER (PARTITION BY product_id) AS share FROM g
