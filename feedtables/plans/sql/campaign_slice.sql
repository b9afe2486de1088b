WITH c AS (SELECT campaign_id, row_number() OVER (ORDER BY campaign_id) AS position FROM (SELECT DISTINCT campaign_id FROM ad_insights))
SELECT CAST(position AS INTEGER) AS position, campaign_id FROM c WHERE position BETWEEN 51 AND 100
