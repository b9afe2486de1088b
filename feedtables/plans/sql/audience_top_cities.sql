WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC) AS rn FROM audience_breakdowns WHERE dimension = 'city') WHERE rn = 1),
e AS (SELECT account_id, fetched_at, r.dimension_values[1] AS label, r.value AS value, pos
      FROM (SELECT account_id, fetched_at, unnest(data[1].total_value.breakdowns[1].results) AS r,
                   generate_subscripts(data[1].total_value.breakdowns[1].results, 1) AS pos FROM n)),
f AS (SELECT account_id, any_value(fetched_at) AS fetched_at, label, arg_min_null(value, pos) AS value FROM e GROUP BY account_id, label),
k AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY value DESC, label ASC) AS rank FROM f)
SELECT account_id, CAST(rank AS INTEGER) AS rank, label AS city, value, fetched_at FROM k WHERE rank <= 10
