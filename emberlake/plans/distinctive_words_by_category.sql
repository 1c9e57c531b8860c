WITH t AS (SELECT product_category, unnest(string_split(review_body, ' ')) AS word FROM reviews WHERE review_body IS NOT NULL),
corpus AS (SELECT word, count(*) AS count FROM t GROUP BY word),
top AS (SELECT word FROM corpus ORDER BY count DESC, word LIMIT 1000),
g AS (SELECT product_category, word, count(*) AS count FROM t WHERE word NOT IN (SELECT word FROM top) GROUP BY 1, 2)
SELECT product_category, CAST(row_number() OVER (PARTITION BY product_category ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM g QUALIFY rank <= 5
