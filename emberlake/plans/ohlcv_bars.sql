SELECT time_bucket(INTERVAL '1 hour', make_timestamp(time * 1000)) AS time, symbol,
       arg_min(price, (time, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time, trade_id)) AS close, sum(CAST(qty AS DOUBLE)) AS volume
FROM ticks GROUP BY 1, 2
