WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)
), prices AS (
  SELECT date, symbol, CAST(arg_max(price, (time, trade_id)) AS DOUBLE) AS price
  FROM days JOIN ticks ON time < epoch_ms(CAST(date + INTERVAL 1 DAY AS TIMESTAMP))
  GROUP BY date, symbol
), holdings AS (
  SELECT user_id, symbol, CAST(position AS DOUBLE) * CASE WHEN symbol = 'USDT' THEN 1 ELSE price END AS worth
  FROM positions p
  LEFT JOIN (SELECT symbol, price FROM prices WHERE date = DATE '2024-03-31') USING (symbol)
  WHERE last_updated = (SELECT max(last_updated) FROM positions q WHERE q.user_id = p.user_id AND last_updated <= DATE '2024-03-31')
), moves AS (
  SELECT n.date, n.symbol, n.price / b.price - 1 AS move
  FROM prices n JOIN prices b ON b.symbol = n.symbol AND b.date = n.date - 1
  WHERE b.price <> 0 AND n.symbol <> 'USDT'
), changes AS (
  SELECT user_id, date, sum(worth * coalesce(move, 0)) AS change
  FROM holdings CROSS JOIN (SELECT date FROM days WHERE date > DATE '2024-03-01') LEFT JOIN moves USING (date, symbol)
  GROUP BY user_id, date
)
SELECT user_id, total_value, list_sort(list(change))[1] AS worst_change, list_sort(list(change))[2] AS value_at_risk
FROM changes JOIN (SELECT user_id, sum(worth) AS total_value FROM holdings GROUP BY user_id) USING (user_id)
GROUP BY user_id, total_value
