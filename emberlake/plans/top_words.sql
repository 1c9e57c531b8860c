WITH c AS (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(string_split(review_body, ' ')) AS word FROM reviews WHERE review_body IS NOT NULL)
  GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c QUALIFY rank <= 1000
