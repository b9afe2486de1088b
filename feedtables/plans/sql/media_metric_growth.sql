WITH u AS (SELECT media_id, fetched_at, CAST(json_extract(body, '$.data') AS JSON[]) AS data FROM media_details
  WHERE error IS NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
m AS (SELECT media_id, fetched_at, TRY_CAST(json_extract(list_filter(data, lambda x: json_extract_string(x, '$.name') = 'reach')[1], '$.values[0].value') AS BIGINT) AS reach, TRY_CAST(json_extract(list_filter(data, lambda x: json_extract_string(x, '$.name') = 'impressions')[1], '$.values[0].value') AS BIGINT) AS impressions FROM u),
g AS (
  SELECT media_id, count(DISTINCT fetched_at) AS answers, arg_min_null(reach, fetched_at) AS reach_first, arg_max_null(reach, fetched_at) AS reach_last,
    arg_min_null(impressions, fetched_at) AS impressions_first, arg_max_null(impressions, fetched_at) AS impressions_last,
    (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 3600000000.0 AS hours_between
  FROM m GROUP BY 1)
SELECT media_id, answers, reach_first, reach_last, impressions_first, impressions_last, CAST(hours_between AS DOUBLE) AS hours_between
FROM g WHERE answers >= 2
