SELECT ad_id, count(DISTINCT (campaign_name, adset_name, ad_name)) AS versions,
  arg_min(campaign_name, (fetched_at, campaign_name)) AS first_campaign_name,
  arg_max(campaign_name, (fetched_at, campaign_name)) AS last_campaign_name
FROM ad_insights GROUP BY 1 HAVING count(DISTINCT (campaign_name, adset_name, ad_name)) > 1
