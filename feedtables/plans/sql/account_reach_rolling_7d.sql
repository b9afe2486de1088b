WITH v AS (
  SELECT account_id, fetched_at, unnest(list_filter(data, lambda x: x.name = 'reach')[1]."values") AS v FROM account_metrics),
daily AS (
  SELECT account_id, CAST(timezone('UTC', strptime(v.end_time, '%Y-%m-%dT%H:%M:%S%z')) AS TIMESTAMP) AS date,
    arg_max(v.value, fetched_at) AS reach
  FROM v WHERE v.value IS NOT NULL GROUP BY 1, 2)
SELECT a.account_id, a.date, a.reach, sum(b.reach) AS reach_7d, count(*) AS days_7d
FROM daily a JOIN daily b ON a.account_id = b.account_id AND b.date > a.date - INTERVAL 7 DAY AND b.date <= a.date
GROUP BY 1, 2, 3
