WITH k AS (
  SELECT 'players' AS table_name, 'user_id' AS key_columns, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_keys,
         (SELECT count(*) FROM (SELECT user_id FROM players WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys FROM players
  UNION ALL
  SELECT 'reviews', 'review_id', count(*), count(*) FILTER (WHERE review_id IS NULL),
         (SELECT count(*) FROM (SELECT review_id FROM reviews WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM reviews
  UNION ALL
  SELECT 'ticks', 'trade_id', count(*), count(*) FILTER (WHERE trade_id IS NULL),
         (SELECT count(*) FROM (SELECT trade_id FROM ticks WHERE trade_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM ticks
  UNION ALL
  SELECT 'order_log', 'topic,partition,offset', count(*),
         count(*) FILTER (WHERE topic IS NULL OR "partition" IS NULL OR "offset" IS NULL),
         (SELECT count(*) FROM (SELECT topic, "partition", "offset" FROM order_log
                                WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
                                GROUP BY 1, 2, 3 HAVING count(*) > 1)) FROM order_log)
SELECT table_name, key_columns, rows, null_keys, repeated_keys, null_keys = 0 AND repeated_keys = 0 AS passed FROM k
