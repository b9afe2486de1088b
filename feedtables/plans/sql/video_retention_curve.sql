-- the newest fetch of each ad and day; fetches tied in full are settled like the job: the greatest typed
-- ad-day (campaign, impressions, clicks, reach, spend, leads, purchases, curve), NULL lowest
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
    (CASE WHEN len(list_filter(video_play_curve_actions, lambda x: x.action_type = 'video_view')) > 0 THEN list_filter(video_play_curve_actions, lambda x: x.action_type = 'video_view')[1].value ELSE NULL END) IS NOT NULL DESC,
    list_transform(CASE WHEN len(list_filter(video_play_curve_actions, lambda x: x.action_type = 'video_view')) > 0 THEN list_filter(video_play_curve_actions, lambda x: x.action_type = 'video_view')[1].value ELSE NULL END, lambda v: {'n': v IS NOT NULL, 'v': v}) DESC) AS rn
  FROM ad_insights),
ad AS (
  SELECT ad_id, list_filter(video_play_curve_actions, lambda x: x.action_type = 'video_view')[1].value AS curve
  FROM ranked_fetches WHERE rn = 1),
pts AS (
  SELECT ad_id, unnest(curve) AS pct, unnest(range(1, len(curve) + 1)) AS position FROM ad WHERE curve IS NOT NULL)
SELECT ad_id, CAST(position AS INTEGER) AS position, count(pct) AS days, avg(CAST(pct AS DOUBLE)) AS mean_pct
FROM pts GROUP BY 1, 2
