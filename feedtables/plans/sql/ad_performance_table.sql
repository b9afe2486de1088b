-- each fetch typed as a table row; the newest per identifier wins, and fetches tied in full are settled like
-- the job: the greatest typed row, column by column in table order, NULL lowest
WITH typed AS (
  SELECT fetched_at, campaign_name || adset_name || ad_name || date_start || date_stop AS unique_identifier,
    campaign_name,
    adset_name,
    ad_name,
    TRY_CAST(date_start AS TIMESTAMP) AS date_start,
    TRY_CAST(date_stop AS TIMESTAMP) AS date_stop,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'lead')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'lead')[1].value AS BIGINT) ELSE 0 END AS leads,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'landing_page_view')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'landing_page_view')[1].value AS BIGINT) ELSE 0 END AS landing_page_views,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'link_click')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'link_click')[1].value AS BIGINT) ELSE 0 END AS link_clicks,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'omni_purchase')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'omni_purchase')[1].value AS BIGINT) ELSE 0 END AS purchases,
    TRY_CAST(clicks AS BIGINT) AS clicks,
    TRY_CAST(impressions AS BIGINT) AS impressions,
    TRY_CAST(reach AS BIGINT) AS reach,
    TRY_CAST(full_view_impressions AS BIGINT) AS full_view_impressions,
    TRY_CAST(full_view_reach AS BIGINT) AS full_view_reach,
    TRY_CAST(spend AS DECIMAL(18,4)) AS spend,
    TRY_CAST(social_spend AS DECIMAL(18,4)) AS social_spend,
    CASE WHEN len(list_filter(cost_per_action_type, lambda x: x.action_type = 'lead')) > 0 THEN TRY_CAST(list_filter(cost_per_action_type, lambda x: x.action_type = 'lead')[1].value AS DOUBLE) ELSE 0 END AS cost_per_leads,
    CASE WHEN len(list_filter(cost_per_action_type, lambda x: x.action_type = 'landing_page_view')) > 0 THEN TRY_CAST(list_filter(cost_per_action_type, lambda x: x.action_type = 'landing_page_view')[1].value AS DOUBLE) ELSE 0 END AS cost_per_landing_page_views,
    CASE WHEN len(list_filter(cost_per_action_type, lambda x: x.action_type = 'link_click')) > 0 THEN TRY_CAST(list_filter(cost_per_action_type, lambda x: x.action_type = 'link_click')[1].value AS DOUBLE) ELSE 0 END AS cost_per_link_clicks,
    CASE WHEN len(list_filter(cost_per_action_type, lambda x: x.action_type = 'omni_purchase')) > 0 THEN TRY_CAST(list_filter(cost_per_action_type, lambda x: x.action_type = 'omni_purchase')[1].value AS DOUBLE) ELSE 0 END AS cost_per_purchase,
    CASE WHEN len(list_filter(purchase_roas, lambda x: x.action_type = 'omni_purchase')) > 0 THEN TRY_CAST(list_filter(purchase_roas, lambda x: x.action_type = 'omni_purchase')[1].value AS DOUBLE) ELSE 0 END AS purchase_roas,
    TRY_CAST(cpc AS DOUBLE) AS cpc,
    TRY_CAST(cpm AS DOUBLE) AS cpm,
    TRY_CAST(cpp AS DOUBLE) AS cpp,
    TRY_CAST(ctr AS DOUBLE) AS ctr,
    TRY_CAST(frequency AS DOUBLE) AS frequency
  FROM ad_insights),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_identifier ORDER BY
    fetched_at DESC,
    campaign_name DESC NULLS LAST,
    adset_name DESC NULLS LAST,
    ad_name DESC NULLS LAST,
    date_start DESC NULLS LAST,
    date_stop DESC NULLS LAST,
    leads DESC NULLS LAST,
    landing_page_views DESC NULLS LAST,
    link_clicks DESC NULLS LAST,
    purchases DESC NULLS LAST,
    clicks DESC NULLS LAST,
    impressions DESC NULLS LAST,
    reach DESC NULLS LAST,
    full_view_impressions DESC NULLS LAST,
    full_view_reach DESC NULLS LAST,
    spend DESC NULLS LAST,
    social_spend DESC NULLS LAST,
    cost_per_leads DESC NULLS LAST,
    cost_per_landing_page_views DESC NULLS LAST,
    cost_per_link_clicks DESC NULLS LAST,
    cost_per_purchase DESC NULLS LAST,
    purchase_roas DESC NULLS LAST,
    cpc DESC NULLS LAST,
    cpm DESC NULLS LAST,
    cpp DESC NULLS LAST,
    ctr DESC NULLS LAST,
    frequency DESC NULLS LAST) AS rn
  FROM typed)
SELECT * EXCLUDE (fetched_at, rn) FROM ranked WHERE rn = 1
