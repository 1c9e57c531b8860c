SELECT min({'p': "partition", 'o': "offset"}).p AS first_partition, min({'p': "partition", 'o': "offset"}).o AS first_offset,
       count(*) AS copies,
       CASE WHEN try(json_type(try(decode(value)), '$.order_id')) = 'VARCHAR' THEN json_extract_string(try(decode(value)), '$.order_id') END AS order_id
FROM order_log WHERE value IS NOT NULL
GROUP BY key, value, "timestamp" HAVING count(*) >= 2
