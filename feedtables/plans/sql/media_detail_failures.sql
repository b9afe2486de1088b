WITH items AS (
  SELECT id, arg_max(account_id, fetched_at) AS account_id, arg_max(content_type, fetched_at) AS content_type
  FROM media_items GROUP BY 1),
d AS (
  SELECT i.account_id, i.content_type, CAST(timezone('UTC', d.fetched_at) AS DATE) AS day,
    NOT coalesce(d.error IS NULL AND json_valid(d.body) AND json_type(d.body) = 'OBJECT' AND json_type(d.body, '$.data') = 'ARRAY', false) AS failed
  FROM media_details d LEFT JOIN items i ON i.id = d.media_id)
SELECT account_id, content_type, day, count(*) AS requests, count(*) FILTER (WHERE failed) AS failures
FROM d GROUP BY 1, 2, 3
