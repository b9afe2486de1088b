WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, purchase, buyer, producer, product) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1), nc AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY transaction ORDER BY fetched_at DESC, request_status DESC, product, exchange_rate_currency_payout, commissions) AS rn FROM commission_lists t WHERE transaction IS NOT NULL) WHERE rn = 1),
o AS (SELECT transaction, list_filter(commissions, lambda x: x.user.email = 'conta.principal@estudio-aurora.example') AS m FROM nc)
SELECT CAST(make_timestamp((c.purchase.order_date - 10800000) * 1000) AS DATE) AS day,
  CASE WHEN len(m) = 0 THEN '0' ELSE m[1].commission.currency_code END AS currency_code, count(*) AS sales,
  sum(CASE WHEN len(m) = 0 THEN 0 ELSE m[1].commission.value END) AS owner_income
FROM cur c JOIN o ON o.transaction = c.tx
WHERE c.request_status IN ('APPROVED', 'COMPLETE') AND c.purchase.order_date <> 0 GROUP BY 1, 2
