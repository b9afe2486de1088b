-- the audience rows as in the audience table (see social_demographics_table.sql), with non-null values, and each
-- label's share of its account, day and dimension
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
SELECT account_id, date, dimension, label, value,
  CASE WHEN sum(value) OVER (PARTITION BY account_id, date, dimension) <> 0
    THEN value / sum(value) OVER (PARTITION BY account_id, date, dimension) END AS share
FROM latest WHERE value IS NOT NULL
