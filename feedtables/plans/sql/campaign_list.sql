SELECT campaign_id, arg_max(campaign_name, (fetched_at, campaign_name)) AS campaign_name, count(DISTINCT ad_id) AS n_ads,
  min(CAST(date_start AS DATE)) AS first_day, max(CAST(date_start AS DATE)) AS last_day
FROM ad_insights GROUP BY 1
