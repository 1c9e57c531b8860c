WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)
), dated AS (
  SELECT date, user_id, max(last_updated) AS positions_date
  FROM days JOIN positions ON last_updated <= date
  GROUP BY date, user_id
), prices AS (
  SELECT date, symbol, arg_max(price, (time, trade_id)) AS price
  FROM days JOIN ticks ON time < epoch_ms(CAST(date + INTERVAL 1 DAY AS TIMESTAMP))
  GROUP BY date, symbol
)
SELECT date, user_id, positions_date,
       sum(CASE WHEN symbol = 'USDT' THEN CAST(position AS DOUBLE) ELSE CAST(position AS DOUBLE) * price END) AS total_value
FROM dated
JOIN positions p USING (user_id)
LEFT JOIN prices USING (date, symbol)
WHERE p.last_updated = positions_date
GROUP BY date, user_id, positions_date
