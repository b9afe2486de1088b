WITH newest AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY transaction ORDER BY fetched_at DESC NULLS LAST,
    request_status DESC NULLS LAST, product IS NOT NULL DESC, product.id DESC NULLS LAST, product.name DESC NULLS LAST,
    exchange_rate_currency_payout DESC NULLS LAST, commissions DESC NULLS LAST) AS rn
  FROM commission_lists t WHERE transaction IS NOT NULL) WHERE rn = 1),
entries AS (SELECT transaction, request_status, unnest(commissions) AS x, unnest(range(1, len(commissions) + 1)) AS position FROM newest)
SELECT transaction, position::INT AS position, request_status AS purchase_status, x.source AS source, x.commission.value AS value,
  x.commission.currency_code AS currency_code, x.user.ucode AS ucode, x.user.email AS email, x.user.name AS name
FROM entries
