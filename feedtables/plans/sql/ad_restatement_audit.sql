-- copies fetched at the same instant: the least (spend, leads) is first, the greatest last, NULL lowest
WITH r AS (SELECT ad_id, date_start, fetched_at, TRY_CAST(spend AS DECIMAL(18,4)) AS spend,
  CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'lead')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'lead')[1].value AS BIGINT) ELSE 0 END AS leads
  FROM ad_insights),
o AS (SELECT *,
  row_number() OVER (PARTITION BY ad_id, date_start ORDER BY fetched_at, spend NULLS FIRST, leads NULLS FIRST) AS up,
  row_number() OVER (PARTITION BY ad_id, date_start ORDER BY fetched_at DESC, spend DESC NULLS LAST, leads DESC NULLS LAST) AS down
  FROM r)
SELECT ad_id, CAST(date_start AS DATE) AS day, count(DISTINCT fetched_at) AS fetches,
  CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP) AS first_fetched_at, CAST(timezone('UTC', max(fetched_at)) AS TIMESTAMP) AS last_fetched_at,
  any_value(spend) FILTER (WHERE up = 1) AS spend_first, any_value(spend) FILTER (WHERE down = 1) AS spend_last,
  any_value(leads) FILTER (WHERE up = 1) AS leads_first, any_value(leads) FILTER (WHERE down = 1) AS leads_last
FROM o GROUP BY ad_id, date_start HAVING count(DISTINCT fetched_at) >= 2
