WITH v AS (
  SELECT account_id, fetched_at, 'impressions' AS name, unnest(list_filter(data, lambda x: x.name = 'impressions')[1]."values") AS v FROM account_metrics
  UNION ALL
  SELECT account_id, fetched_at, 'profile_views' AS name, unnest(list_filter(data, lambda x: x.name = 'profile_views')[1]."values") AS v FROM account_metrics
  UNION ALL
  SELECT account_id, fetched_at, 'reach' AS name, unnest(list_filter(data, lambda x: x.name = 'reach')[1]."values") AS v FROM account_metrics),
w AS (
  SELECT account_id, CAST(timezone('UTC', strptime(v.end_time, '%Y-%m-%dT%H:%M:%S%z')) AS TIMESTAMP) AS date, name, fetched_at, v.value AS value FROM v),
metrics AS (
  SELECT account_id, date,
    arg_max(value, fetched_at) FILTER (WHERE name = 'impressions' AND value IS NOT NULL) AS impressions,
    arg_max(value, fetched_at) FILTER (WHERE name = 'profile_views' AND value IS NOT NULL) AS profile_views,
    arg_max(value, fetched_at) FILTER (WHERE name = 'reach' AND value IS NOT NULL) AS reach
  FROM w GROUP BY 1, 2),
followers AS (
  SELECT account_id, CAST(CAST(timezone('UTC', fetched_at) AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS date,
    arg_max(followers_count, fetched_at) FILTER (WHERE followers_count IS NOT NULL) AS followers_count
  FROM follower_counts GROUP BY 1, 2)
SELECT coalesce(m.account_id, f.account_id) AS account_id, coalesce(m.date, f.date) AS date,
  m.impressions, m.profile_views, m.reach, f.followers_count
FROM metrics m FULL JOIN followers f ON m.account_id = f.account_id AND m.date = f.date
