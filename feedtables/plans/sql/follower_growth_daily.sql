WITH d AS (SELECT account_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
    arg_max(followers_count, fetched_at) FILTER (WHERE followers_count IS NOT NULL) AS followers
  FROM follower_counts GROUP BY 1, 2 HAVING count(followers_count) > 0)
SELECT account_id, day, followers, followers - lag(followers) OVER w AS change,
  CAST(day - lag(day) OVER w AS INTEGER) AS days_since_previous
FROM d WINDOW w AS (PARTITION BY account_id ORDER BY day)
