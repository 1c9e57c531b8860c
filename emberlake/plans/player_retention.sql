WITH parsed AS (
  SELECT src_path, line_no, line,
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
), usable AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND user_id IS NOT NULL), firsts AS (
  SELECT user_id, min(CAST(ts AS DATE)) AS first_date FROM usable GROUP BY user_id
), sizes AS (SELECT first_date, count(*) AS new_players FROM firsts GROUP BY first_date)
SELECT first_date, CAST(ts AS DATE) - first_date AS day_number, count(DISTINCT user_id) AS players, any_value(new_players) AS new_players
FROM usable JOIN firsts USING (user_id) JOIN sizes USING (first_date)
GROUP BY ALL
