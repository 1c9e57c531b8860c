WITH closes AS (
  SELECT CAST(make_timestamp(time * 1000) AS DATE) AS d, symbol, arg_max(price, (time, trade_id)) AS close
  FROM ticks GROUP BY 1, 2)
, totals AS (
  SELECT p.last_updated AS date, p.user_id,
         sum(CASE WHEN p.symbol = 'USDT' THEN CAST(p.position AS DOUBLE) ELSE CAST(p.position AS DOUBLE) * CAST(c.close AS DOUBLE) END) AS total_value
  FROM positions p LEFT JOIN closes c ON c.d = p.last_updated AND c.symbol = p.symbol
  WHERE p.last_updated BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  GROUP BY 1, 2)
SELECT user_id, date, total_value,
       lag(date) OVER w AS prev_date, lag(total_value) OVER w AS prev_total,
       total_value - lag(total_value) OVER w AS change
FROM totals WINDOW w AS (PARTITION BY user_id ORDER BY date)
