WITH usable AS (
  SELECT src_path, line,
         try(json_extract_string(line, '$.event_type')) AS event_type,
         try(CAST(json_extract(line, '$.user_id') AS BIGINT)) AS user_id,
         try_strptime(try(json_extract_string(line, '$.timestamp')), '%Y-%m-%d %H:%M:%S') AS ts
  FROM game_event_lines
  WHERE try(json_type(line, '$.event_id')) = 'VARCHAR'
    AND try(json_type(line, '$.event_type')) = 'VARCHAR'
    AND try(json_type(line, '$.user_id')) IN ('BIGINT', 'UBIGINT')
    AND try(json_type(line, '$.timestamp')) = 'VARCHAR'
    AND regexp_matches(try(json_extract_string(line, '$.timestamp')), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
), ev AS (SELECT * FROM usable WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT CAST(ts AS DATE) AS event_date, event_type, count(DISTINCT user_id) AS active_players, count(*) AS events
FROM ev GROUP BY 1, 2
