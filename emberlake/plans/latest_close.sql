SELECT symbol, time_bucket(INTERVAL '1 hour', make_timestamp(arg_max(time, (time, trade_id)) * 1000)) AS time,
       arg_max(price, (time, trade_id)) AS close
FROM ticks GROUP BY symbol
