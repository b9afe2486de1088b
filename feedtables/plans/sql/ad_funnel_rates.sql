-- each fetch typed first; the newest per ad and day wins, and fetches tied in full are settled like the job:
-- the greatest (impressions, leads, landing page views, link clicks, purchases), NULL lowest
WITH f AS (SELECT ad_id, date_start, fetched_at, TRY_CAST(impressions AS BIGINT) AS impressions,
  CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'lead')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'lead')[1].value AS BIGINT) ELSE 0 END AS leads,
  CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'landing_page_view')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'landing_page_view')[1].value AS BIGINT) ELSE 0 END AS landing_page_views,
  CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'link_click')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'link_click')[1].value AS BIGINT) ELSE 0 END AS link_clicks,
  CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'omni_purchase')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'omni_purchase')[1].value AS BIGINT) ELSE 0 END AS purchases
  FROM ad_insights),
s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, date_start ORDER BY fetched_at DESC,
    impressions DESC NULLS LAST, leads DESC NULLS LAST, landing_page_views DESC NULLS LAST, link_clicks DESC NULLS LAST,
    purchases DESC NULLS LAST) AS rn FROM f) WHERE rn = 1),
g AS (SELECT ad_id, sum(impressions) AS impressions, sum(link_clicks) AS link_clicks, sum(landing_page_views) AS landing_page_views,
  sum(leads) AS leads, sum(purchases) AS purchases FROM s GROUP BY 1)
SELECT *, CASE WHEN impressions <> 0 THEN link_clicks / impressions END AS click_rate,
  CASE WHEN link_clicks <> 0 THEN landing_page_views / link_clicks END AS view_rate,
  CASE WHEN landing_page_views <> 0 THEN leads / landing_page_views END AS lead_rate,
  CASE WHEN landing_page_views <> 0 THEN purchases / landing_page_views END AS purchase_rate
FROM g
