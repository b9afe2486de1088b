WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, id ORDER BY fetched_at DESC) AS rn FROM media_items) WHERE rn = 1),
t AS (SELECT account_id, id, unnest(regexp_extract_all(caption, '#([\p{L}\p{Nd}_]+)', 1)) AS tag FROM n WHERE content_type = 'POST' AND caption IS NOT NULL)
SELECT account_id, lower(tag) AS hashtag, count(DISTINCT id) AS posts, count(*) AS uses FROM t GROUP BY 1, 2
