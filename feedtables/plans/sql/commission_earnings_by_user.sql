WITH nc AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY transaction ORDER BY fetched_at DESC, request_status DESC, product, exchange_rate_currency_payout, commissions) AS rn FROM commission_lists t WHERE transaction IS NOT NULL) WHERE rn = 1),
e AS (SELECT transaction, unnest(commissions) AS x FROM nc)
SELECT x.user.ucode AS ucode, x.source AS source, x.commission.currency_code AS currency_code, count(*) AS entries,
  count(DISTINCT transaction) AS transactions, sum(x.commission.value) AS total
FROM e WHERE x.user.ucode IS NOT NULL GROUP BY 1, 2, 3
