WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, purchase, buyer, producer, product) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1),
f AS (SELECT c.tx AS transaction, c.request_status AS purchase_status,
  EXISTS (SELECT 1 FROM commission_lists x WHERE x.transaction = c.tx) AS has_commissions,
  EXISTS (SELECT 1 FROM participant_lists x WHERE x.transaction = c.tx) AS has_participants,
  EXISTS (SELECT 1 FROM price_details x WHERE x.transaction = c.tx) AS has_prices FROM cur c)
SELECT * FROM f WHERE NOT (has_commissions AND has_participants AND has_prices)
