WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, purchase, buyer, producer, product) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1),
ever AS (SELECT DISTINCT purchase.transaction AS tx FROM purchases WHERE request_status IN ('APPROVED', 'COMPLETE')),
g AS (SELECT c.product.id AS product_id, count(*) AS approved,
        count(*) FILTER (WHERE request_status IN ('REFUNDED', 'PARTIALLY_REFUNDED')) AS refunded,
        count(*) FILTER (WHERE request_status = 'CHARGEBACK') AS chargeback
      FROM cur c JOIN ever USING (tx) GROUP BY 1)
SELECT *, refunded / approved AS refund_rate, chargeback / approved AS chargeback_rate FROM g
