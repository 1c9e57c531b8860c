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
), usable AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND user_id IS NOT NULL), counted AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY src_path, line_no) AS place FROM usable
)
SELECT k.event_id, k.event_type, k.ts AS "timestamp", k.user_id, k.src_path, k.line_no, n.deliveries, n.versions
FROM counted k
JOIN (SELECT event_id, count(*) AS deliveries, count(DISTINCT line) AS versions FROM usable GROUP BY event_id) n USING (event_id)
WHERE k.place = 1
