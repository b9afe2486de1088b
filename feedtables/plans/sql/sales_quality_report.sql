WITH t AS (
  SELECT 'purchases' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeat_rows,
    count(*) FILTER (WHERE purchase.transaction IS NULL) AS null_transactions, count(DISTINCT purchase.transaction) AS transactions,
    max(fetched_at) AS last_fetched_at FROM purchases
  UNION ALL
  SELECT 'commission_lists', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM commission_lists)),
    count(*) FILTER (WHERE transaction IS NULL), count(DISTINCT transaction), max(fetched_at) FROM commission_lists
  UNION ALL
  SELECT 'participant_lists', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM participant_lists)),
    count(*) FILTER (WHERE transaction IS NULL), count(DISTINCT transaction), max(fetched_at) FROM participant_lists
  UNION ALL
  SELECT 'price_details', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_details)),
    count(*) FILTER (WHERE transaction IS NULL), count(DISTINCT transaction), max(fetched_at) FROM price_details)
SELECT table_name, rows, repeat_rows, null_transactions, transactions,
  CAST(timezone('UTC', last_fetched_at) AS TIMESTAMP) AS last_fetched_at FROM t
