WITH nc AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY transaction ORDER BY fetched_at DESC, request_status DESC, product, exchange_rate_currency_payout, commissions) AS rn FROM commission_lists t WHERE transaction IS NOT NULL) WHERE rn = 1),
hits AS (
  SELECT transaction, commissions,
    list_filter(commissions, lambda x: x.user.email = 'conta.principal@estudio-aurora.example') AS m,
    list_filter(commissions, lambda x: x.source = 'ADDON') AS a,
    list_filter(commissions, lambda x: x.source = 'PRODUCER' AND x.user.email IS DISTINCT FROM 'conta.principal@estudio-aurora.example') AS p
  FROM nc),
v AS (
  SELECT transaction,
    CASE WHEN len(m) = 0 THEN 0 ELSE m[1].commission.value END AS mv,
    CASE WHEN len(m) = 0 THEN '0' ELSE m[1].commission.currency_code END AS mc,
    CASE WHEN len(a) = 0 THEN 0 ELSE a[1].commission.value END AS av,
    CASE WHEN len(p) = 0 THEN 0 ELSE p[1].commission.value END AS pv,
    coalesce(list_sum(list_transform(commissions, lambda x: coalesce(x.commission.value, 0))), 0) AS total
  FROM hits)
SELECT transaction, CAST(mv AS DECIMAL(18,4)) AS purchase_offer_price_main_user, mc AS purchase_offer_currency_code,
  CAST(av AS DECIMAL(18,4)) AS purchase_addon_tax, CAST(pv AS DECIMAL(18,4)) AS purchase_offer_price_producer,
  CAST(total - (av + pv + mv) AS DECIMAL(18,4)) AS purchase_offer_price_coproducers_affiliates
FROM v
