-- the newest fetch of each ad and day; fetches tied in full are settled like the job: the greatest typed
-- ad-day (campaign, impressions, clicks, reach, spend, leads, purchases, roas), NULL lowest
WITH ranked_fetches AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id, date_start ORDER BY
    fetched_at DESC,
    campaign_id DESC,
    TRY_CAST(impressions AS BIGINT) DESC NULLS LAST,
    TRY_CAST(clicks AS BIGINT) DESC NULLS LAST,
    TRY_CAST(reach AS BIGINT) DESC NULLS LAST,
    TRY_CAST(spend AS DECIMAL(18,4)) DESC NULLS LAST,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'lead')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'lead')[1].value AS BIGINT) ELSE 0 END DESC NULLS LAST,
    CASE WHEN len(list_filter(actions, lambda x: x.action_type = 'omni_purchase')) > 0 THEN TRY_CAST(list_filter(actions, lambda x: x.action_type = 'omni_purchase')[1].value AS BIGINT) ELSE 0 END DESC NULLS LAST,
    CASE WHEN len(list_filter(purchase_roas, lambda x: x.action_type = 'omni_purchase')) > 0 THEN TRY_CAST(list_filter(purchase_roas, lambda x: x.action_type = 'omni_purchase')[1].value AS DOUBLE) ELSE 0 END DESC NULLS LAST) AS rn
  FROM ad_insights),
ad AS (
  SELECT campaign_id, ad_id, CAST(TRY_CAST(spend AS DECIMAL(18,4)) AS DOUBLE) AS spend,
    coalesce(TRY_CAST(list_filter(purchase_roas, lambda x: x.action_type = 'omni_purchase')[1].value AS DOUBLE), 0) AS roas
  FROM ranked_fetches WHERE rn = 1),
per AS (
  SELECT campaign_id, ad_id, sum(spend) AS spend, sum(spend * roas) AS revenue FROM ad GROUP BY 1, 2),
ranked AS (
  SELECT campaign_id, CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY revenue / spend DESC, ad_id) AS INTEGER) AS rank,
    ad_id, spend, revenue, revenue / spend AS roas FROM per WHERE spend <> 0)
SELECT * FROM ranked WHERE rank <= 5
