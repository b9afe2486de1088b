WITH d AS (SELECT campaign_id, ad_id, date_start, count(*) AS n, count(DISTINCT fetched_at) AS f FROM ad_insights GROUP BY 1, 2, 3),
c AS (SELECT campaign_id, sum(n) AS rows, count(*) AS ad_days, count(*) FILTER (WHERE f > 1) AS refetched_ad_days FROM d GROUP BY 1)
SELECT * FROM c UNION ALL SELECT NULL, sum(rows), sum(ad_days), sum(refetched_ad_days) FROM c
