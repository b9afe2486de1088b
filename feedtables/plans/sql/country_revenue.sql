-- the current sale is the newest extract; extracts tied in full are settled like the job: the greatest
-- of the fields it reads wins, NULL lowest (each IS NOT NULL marker puts NULL below any value)
WITH cur AS (
  SELECT * FROM (SELECT p.*, p.purchase.transaction AS tx,
      row_number() OVER (PARTITION BY p.purchase.transaction ORDER BY fetched_at DESC, request_status DESC, 
      p.purchase.price IS NOT NULL DESC, p.purchase.price.value DESC NULLS LAST, p.purchase.price.currency_code DESC NULLS LAST) AS rn
    FROM purchases p WHERE p.purchase.transaction IS NOT NULL) WHERE rn = 1),
np AS (
  SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY transaction ORDER BY fetched_at DESC, request_status DESC,
      users IS NOT NULL DESC,
      list_transform(users, lambda u: {'n': u.user.address.country IS NOT NULL, 'v': u.user.address.country}) DESC) AS rn
    FROM participant_lists t WHERE transaction IS NOT NULL) WHERE rn = 1),
codes AS (SELECT name, min(code) AS code FROM country_codes GROUP BY name)
SELECT coalesce(codes.code, '00') AS country_code, c.purchase.price.currency_code AS currency_code, count(*) AS sales,
  sum(c.purchase.price.value) AS gross
FROM cur c LEFT JOIN np ON np.transaction = c.tx LEFT JOIN codes ON codes.name = np.users[2].user.address.country
WHERE c.request_status IN ('APPROVED', 'COMPLETE') GROUP BY 1, 2
