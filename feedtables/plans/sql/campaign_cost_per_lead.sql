-- the newest fetch of each ad and day; fetches tied in full are settled like the job: the greatest typed
-- ad-day (campaign, impressions, clicks, reach, spend, leads, purchases), NULL lowest
WITH ranked_fetches AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id, date_start ORDER BY
    fetched_at DESC,
    campaign_id DESC,
    TRY_CAST(impressions AS BIGINT) DESC NULLS LAST,
    TRY_CAST(clicks AS BIGINT) DESC NULLS LAST,
    TRY_CAST(reach AS BIGINT) DESC NULLS LAST,
    TRY_CAST(spend AS DECIMAL(18,4)) DESC NULLS LAST,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'lead')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'lead')[1].value AS BIGINT) ELSE 0 END DESC NULLS LAST,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'omni_purchase')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'omni_purchase')[1].value AS BIGINT) ELSE 0 END DESC NULLS LAST) AS rn
  FROM ad_insights),
ad AS (
  SELECT ad_id, date_start, campaign_id, CAST(date_start AS DATE) AS day,
    TRY_CAST(impressions AS BIGINT) AS impressions, TRY_CAST(clicks AS BIGINT) AS clicks, TRY_CAST(reach AS BIGINT) AS reach,
    TRY_CAST(spend AS DECIMAL(18,4)) AS spend,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'lead')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'lead')[1].value AS BIGINT) ELSE 0 END AS leads,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'omni_purchase')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'omni_purchase')[1].value AS BIGINT) ELSE 0 END AS purchases
  FROM ranked_fetches WHERE rn = 1), g AS (SELECT campaign_id, sum(spend) AS spend, sum(leads) AS leads FROM ad GROUP BY 1)
SELECT *, CASE WHEN leads <> 0 THEN CAST(spend AS DOUBLE) / leads END AS cost_per_lead FROM g
