WITH j AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS v FROM order_log)
SELECT "partition", "offset",
       CASE WHEN try(json_type(v, '$.order_id')) = 'VARCHAR' THEN json_extract_string(v, '$.order_id') END AS order_id,
       CASE WHEN try(json_type(v, '$.user_id')) = 'VARCHAR' THEN json_extract_string(v, '$.user_id') END AS user_id,
       CASE WHEN try(json_type(v, '$.product_id')) = 'VARCHAR' THEN json_extract_string(v, '$.product_id') END AS product_id,
       CASE WHEN try(json_type(v, '$.quantity')) IN ('BIGINT', 'UBIGINT') THEN try(CAST(json_extract(v, '$.quantity') AS INTEGER)) END AS quantity,
       "timestamp"
FROM j
