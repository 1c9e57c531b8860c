SELECT product_id,
       CASE WHEN regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END AS review_date,
       count(*) AS count
FROM reviews WHERE star_rating >= 4 AND helpful_votes >= 10
GROUP BY 1, 2
