WITH seen AS (SELECT DISTINCT product_id, customer_id FROM reviews), reviewers AS (
  SELECT product_id, count(*) AS n FROM seen GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared
  FROM seen a JOIN seen b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL
), scored AS (
  SELECT p.*, shared / (a.n + b.n - shared) AS similarity
  FROM pairs p JOIN reviewers a USING (product_id) JOIN reviewers b ON b.product_id = other_product_id
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS rank,
       other_product_id, shared, similarity
FROM scored
QUALIFY rank <= 5
