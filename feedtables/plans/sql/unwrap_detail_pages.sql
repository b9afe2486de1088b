WITH good AS (
  SELECT media_id, fetched_at, CAST(json_extract(body, '$.data') AS JSON[]) AS data FROM media_details
  WHERE error IS NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
e AS (
  SELECT media_id, fetched_at, unnest(data) AS e, unnest(range(1, len(data) + 1)) AS position FROM good)
SELECT media_id, fetched_at, CAST(position AS INTEGER) AS position, json_extract_string(e, '$.name') AS name,
  json_extract_string(e, '$.period') AS period, CASE WHEN json_type(e, '$.values[0].value') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract_string(e, '$.values[0].value') AS BIGINT) END AS value
FROM e
