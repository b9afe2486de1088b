WITH u AS (SELECT media_id, fetched_at, CAST(json_extract(body, '$.data') AS JSON[]) AS data FROM media_details
  WHERE error IS NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
m AS (
  SELECT media_id, arg_max({
    'impressions': TRY_CAST(json_extract(list_filter(data, lambda x: json_extract_string(x, '$.name') = 'impressions')[1], '$.values[0].value') AS BIGINT),
    'reach': TRY_CAST(json_extract(list_filter(data, lambda x: json_extract_string(x, '$.name') = 'reach')[1], '$.values[0].value') AS BIGINT),
    'shares': TRY_CAST(json_extract(list_filter(data, lambda x: json_extract_string(x, '$.name') = 'shares')[1], '$.values[0].value') AS BIGINT),
    'saved': TRY_CAST(json_extract(list_filter(data, lambda x: json_extract_string(x, '$.name') = 'saved')[1], '$.values[0].value') AS BIGINT),
    'comments': TRY_CAST(json_extract(list_filter(data, lambda x: json_extract_string(x, '$.name') = 'comments')[1], '$.values[0].value') AS BIGINT),
    'likes': TRY_CAST(json_extract(list_filter(data, lambda x: json_extract_string(x, '$.name') = 'likes')[1], '$.values[0].value') AS BIGINT)}, fetched_at) AS v
  FROM u GROUP BY 1),
items AS (
  SELECT account_id, id, arg_max(content_type, fetched_at) AS content_type, arg_max(media_type, fetched_at) AS media_type,
    arg_max(timestamp, fetched_at) AS ts
  FROM media_items GROUP BY 1, 2),
rows AS (
  SELECT i.account_id, i.id, i.content_type, i.media_type,
    CAST(date_trunc('month', CAST(timezone('UTC', strptime(i.ts, '%Y-%m-%dT%H:%M:%S%z')) AS TIMESTAMP)) AS DATE) AS month,
    m.v.impressions AS impressions, m.v.reach AS reach, m.v.shares AS shares, m.v.saved AS saved,
    m.v.comments AS comments, m.v.likes AS likes
  FROM items i LEFT JOIN m ON m.media_id = i.id),
p AS (
  SELECT account_id, month, id, reach,
    CAST(coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0) + coalesce(saved, 0) AS BIGINT) AS engagement
  FROM rows WHERE content_type = 'POST'),
ranked AS (
  SELECT account_id, month, CAST(row_number() OVER (PARTITION BY account_id, month ORDER BY engagement DESC, id) AS INTEGER) AS rank,
    id, engagement, reach FROM p)
SELECT * FROM ranked WHERE rank <= 10
