WITH closes AS (
  SELECT CAST(make_timestamp(time * 1000) AS DATE) AS d, symbol, arg_max(price, (time, trade_id)) AS close
  FROM ticks GROUP BY 1, 2)
SELECT p.user_id,
       sum(CASE WHEN p.symbol = 'USDT' THEN CAST(p.position AS DOUBLE) ELSE CAST(p.position AS DOUBLE) * CAST(c.close AS DOUBLE) END) AS total_value
FROM positions p LEFT JOIN closes c ON c.d = p.last_updated AND c.symbol = p.symbol
WHERE p.last_updated = DATE '2024-03-15'
GROUP BY p.user_id
