-- Of a key that an attribute repeats, the last value counts.
WITH parsed AS (
  SELECT src_path, line_no, line, try(json_extract(line, '$.event_attribute')) AS attribute,
         try(json_extract_string(line, '$.event_id')) AS event_id,
         try(json_extract_string(line, '$.event_type')) AS event_type,
         try(CAST(json_extract(line, '$.user_id') AS BIGINT)) AS user_id,
         try_strptime(try(json_extract_string(line, '$.timestamp')), '%Y-%m-%d %H:%M:%S') AS ts
  FROM game_event_lines
  WHERE try(json_type(line, '$.event_id')) = 'VARCHAR'
    AND try(json_type(line, '$.event_type')) = 'VARCHAR'
    AND try(json_type(line, '$.user_id')) IN ('BIGINT', 'UBIGINT')
    AND try(json_type(line, '$.timestamp')) = 'VARCHAR'
    AND regexp_full_match(try(json_extract_string(line, '$.timestamp')), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), kept AS (
  SELECT * FROM parsed WHERE ts IS NOT NULL AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY src_path, line_no) = 1
), clicks AS (
  SELECT event_id, user_id, ts, CAST(regexp_extract_all(line, '"creative_id":\s*(-?[0-9]+)', 1)[-1] AS BIGINT) AS creative_id
  FROM kept
  WHERE event_type = 'view' AND CAST(attribute->'$.is_click' AS VARCHAR) = 'true' AND json_type(attribute, '$.creative_id') IN ('BIGINT', 'UBIGINT')
), purchases AS (
  SELECT p.event_id, arg_max(c.creative_id, (c.ts, c.event_id)) AS creative_id,
         any_value(CASE WHEN json_type(p.attribute, '$.revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(p.attribute->'$.revenue' AS DOUBLE) ELSE 0 END) AS revenue
  FROM kept p LEFT JOIN clicks c ON c.user_id = p.user_id AND c.ts <= p.ts AND c.ts >= p.ts - INTERVAL 7 DAY
  WHERE p.event_type = 'purchase'
  GROUP BY p.event_id
)
SELECT creative_id, count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'purchase') AS purchases, sum(revenue) AS revenue
FROM (SELECT 'click' AS kind, creative_id, 0.0::DOUBLE AS revenue FROM clicks UNION ALL SELECT 'purchase', creative_id, revenue FROM purchases)
GROUP BY creative_id
