SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(review_body, ' ')) AS word FROM reviews WHERE review_body IS NOT NULL)
GROUP BY word
