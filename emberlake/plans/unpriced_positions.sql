WITH traded AS (SELECT DISTINCT CAST(make_timestamp(time * 1000) AS DATE) AS d, symbol FROM ticks)
SELECT p.last_updated, p.symbol, count(*) AS position_rows, count(DISTINCT p.user_id) AS users
FROM positions p
WHERE p.symbol <> 'USDT' AND NOT EXISTS (SELECT 1 FROM traded t WHERE t.d = p.last_updated AND t.symbol = p.symbol)
GROUP BY 1, 2
