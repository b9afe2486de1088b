WITH r AS (SELECT DISTINCT purchase.transaction AS transaction, fetched_at, request_status FROM purchases WHERE purchase.transaction IS NOT NULL),
l AS (SELECT *, lag(request_status) OVER (PARTITION BY transaction ORDER BY fetched_at, request_status) AS prev FROM r)
SELECT prev AS from_status, request_status AS to_status, count(*) AS transitions, count(DISTINCT transaction) AS transactions
FROM l WHERE prev IS NOT NULL AND prev <> request_status GROUP BY 1, 2
