WITH p AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY transaction ORDER BY fetched_at DESC, request_status DESC, product, real_conversion_rate, coupon, base, total, fee, vat) AS rn FROM price_details t WHERE transaction IS NOT NULL) WHERE rn = 1), c AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY transaction ORDER BY fetched_at DESC, request_status DESC, product, exchange_rate_currency_payout, commissions) AS rn FROM commission_lists t WHERE transaction IS NOT NULL) WHERE rn = 1)
SELECT CASE WHEN p.transaction IS NOT NULL THEN p.transaction ELSE c.transaction END AS transaction,
  CASE WHEN p.transaction IS NOT NULL THEN p.product.id ELSE c.product.id END AS product_id,
  CASE WHEN p.transaction IS NOT NULL THEN p.product.name ELSE c.product.name END AS product_name,
  CASE WHEN p.transaction IS NOT NULL THEN p.request_status ELSE c.request_status END AS purchase_status,
  p.coupon.code AS coupon_code, p.base.currency_code AS base_currency_code, p.total.currency_code AS total_currency_code,
  p.fee.currency_code AS fee_currency_code, p.vat.currency_code AS vat_currency_code,
  c.commissions[1].commission.currency_code AS commissions_currency_code,
  p.base.value AS base_value, p.total.value AS total_value, p.fee.value AS fee_value, p.vat.value AS vat_value,
  p.coupon.value AS coupon_value,
  CAST(round(p.base.value * c.exchange_rate_currency_payout, 4) AS DECIMAL(18,4)) AS base_value_converted,
  CAST(round(p.total.value * c.exchange_rate_currency_payout, 4) AS DECIMAL(18,4)) AS total_value_converted,
  p.real_conversion_rate, c.exchange_rate_currency_payout
FROM p FULL OUTER JOIN c ON p.transaction = c.transaction AND p.product.id = c.product.id AND p.product.name = c.product.name
