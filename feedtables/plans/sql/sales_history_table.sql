-- the newest extract of each transaction, typed as a history row; of extracts tied in full the greatest row as
-- stored wins: field by field in stored order, NULL lowest
WITH newest AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY c.purchase.transaction ORDER BY fetched_at DESC,
      request_status DESC NULLS LAST, c.purchase.status DESC NULLS LAST, c.purchase.commission_as DESC NULLS LAST,
      c.purchase.is_subscription DESC NULLS LAST, c.purchase.recurrency_number DESC NULLS LAST,
      c.purchase.order_date DESC NULLS LAST, c.purchase.approved_date DESC NULLS LAST,
      c.purchase.warranty_expire_date DESC NULLS LAST,
      c.purchase.payment IS NOT NULL DESC, c.purchase.payment.method DESC NULLS LAST, c.purchase.payment.type DESC NULLS LAST,
      c.purchase.payment.installments_number DESC NULLS LAST,
      c.purchase.price IS NOT NULL DESC, c.purchase.price.value DESC NULLS LAST, c.purchase.price.currency_code DESC NULLS LAST,
      c.purchase.platform_fee IS NOT NULL DESC, c.purchase.platform_fee.currency_code DESC NULLS LAST,
      c.purchase.platform_fee.base DESC NULLS LAST, c.purchase.platform_fee.total DESC NULLS LAST,
      c.purchase.platform_fee.percentage DESC NULLS LAST, c.purchase.platform_fee.fixed DESC NULLS LAST,
      c.purchase.tracking IS NOT NULL DESC, c.purchase.tracking.source DESC NULLS LAST,
      c.purchase.tracking.source_sck DESC NULLS LAST, c.purchase.tracking.external_code DESC NULLS LAST,
      c.purchase.offer IS NOT NULL DESC, c.purchase.offer.code DESC NULLS LAST, c.purchase.offer.payment_mode DESC NULLS LAST,
      c.buyer.name DESC NULLS LAST, c.buyer.email DESC NULLS LAST, c.buyer.ucode DESC NULLS LAST,
      c.producer.name DESC NULLS LAST, c.producer.ucode DESC NULLS LAST, c.product.id DESC NULLS LAST,
      c.product.name DESC NULLS LAST) AS rn
    FROM purchases c WHERE c.purchase.transaction IS NOT NULL) WHERE rn = 1)

SELECT c.purchase.transaction AS purchase_transaction, request_status AS purchase_status,
    c.purchase.commission_as AS purchase_commission_as,
    coalesce(c.purchase.is_subscription, false) AS purchase_is_subscription,
    c.purchase.recurrency_number AS purchase_recurrency_number,
    CASE WHEN c.purchase.order_date <> 0 THEN make_timestamp((c.purchase.order_date - 10800000) * 1000) END AS purchase_order_date,
    CASE WHEN c.purchase.approved_date <> 0 THEN make_timestamp((c.purchase.approved_date - 10800000) * 1000) END AS purchase_approved_date,
    CASE WHEN c.purchase.warranty_expire_date <> 0 THEN make_timestamp(c.purchase.warranty_expire_date * 1000) END AS purchase_warranty_expire_date,
    c.purchase.payment.method AS purchase_payment_method, c.purchase.payment.type AS purchase_payment_type,
    c.purchase.payment.installments_number AS purchase_payment_installments_number,
    c.purchase.price.value AS purchase_price_value, c.purchase.price.currency_code AS purchase_price_currency_code,
    c.purchase.platform_fee.currency_code AS purchase_platform_fee_currency_code,
    c.purchase.platform_fee.base AS purchase_platform_fee_base, c.purchase.platform_fee.total AS purchase_platform_fee_total,
    CAST(round(c.purchase.platform_fee.percentage / 100, 8) AS DECIMAL(18,8)) AS purchase_platform_fee_percentage,
    c.purchase.platform_fee.fixed AS purchase_platform_fee_fixed,
    c.purchase.tracking.source AS purchase_tracking_source, c.purchase.tracking.source_sck AS purchase_tracking_source_sck,
    c.purchase.tracking.external_code AS purchase_tracking_external_code,
    c.purchase.offer.code AS purchase_offer_code, c.purchase.offer.payment_mode AS purchase_offer_payment_mode,
    c.buyer.name AS buyer_name, c.buyer.email AS buyer_email, c.buyer.ucode AS buyer_ucode,
    c.producer.name AS producer_name, c.producer.ucode AS producer_ucode,
    c.product.id AS product_id, c.product.name AS product_name
FROM newest c
