WITH cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-03-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
pos AS (SELECT last_updated AS date, count(*) AS n FROM positions GROUP BY 1),
tk AS (SELECT CAST(make_timestamp(time * 1000) AS DATE) AS date, count(*) AS n FROM ticks GROUP BY 1)
SELECT cal.date, coalesce(pos.n, 0) AS position_rows, coalesce(tk.n, 0) AS tick_rows, coalesce(pos.n, 0) > 0 AS ready
FROM cal LEFT JOIN pos USING (date) LEFT JOIN tk USING (date)
