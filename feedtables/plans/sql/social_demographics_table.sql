-- labels of every response (the first occurrence of a label in a response counts), state totals summed over
-- the distinct city labels of one response, then per account, day stamp, dimension and label the latest
-- response holding it (responses stored twice at one instant: the greater value, NULL lowest)
WITH e AS (
  SELECT account_id, dimension, fetched_at, unnest(data[1].total_value.breakdowns[1].results) AS r,
    unnest(range(1, len(data[1].total_value.breakdowns[1].results) + 1)) AS pos
  FROM audience_breakdowns),
labels AS (
  SELECT account_id, dimension, fetched_at, r.dimension_values[1] AS label, arg_min_null(r.value, pos) AS value
  FROM e GROUP BY account_id, dimension, fetched_at, r.dimension_values[1]),
states AS (
  SELECT account_id, 'state' AS dimension, fetched_at, replace(split_part(label, ', ', 2), ' (state)', '') AS label,
    sum(value) AS value
  FROM labels WHERE dimension = 'city' AND label LIKE '%, %' GROUP BY 1, 2, 3, 4),
stamped AS (
  SELECT *, CAST(CAST(timezone('UTC', fetched_at) AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS date
  FROM (SELECT * FROM labels UNION ALL SELECT * FROM states)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id, date, dimension, label
    ORDER BY fetched_at DESC, value DESC NULLS LAST) AS rn FROM stamped) WHERE rn = 1)
SELECT account_id, concat_ws('', strftime(date, '%Y-%m-%dT%H:%M:%S+0000'), dimension, label) AS unique_identifier, date,
  CASE WHEN dimension = 'country' THEN label END AS country, CASE WHEN dimension = 'state' THEN label END AS state,
  CASE WHEN dimension = 'city' THEN label END AS city, CASE WHEN dimension = 'gender' THEN label END AS gender,
  CASE WHEN dimension = 'age' THEN label END AS age,
  CASE WHEN dimension = 'country' THEN value END AS country_value, CASE WHEN dimension = 'state' THEN value END AS state_value,
  CASE WHEN dimension = 'city' THEN value END AS city_value, CASE WHEN dimension = 'gender' THEN value END AS gender_value,
  CASE WHEN dimension = 'age' THEN value END AS age_value
FROM latest
