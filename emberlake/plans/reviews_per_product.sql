SELECT product_id, list_sort(list(review_id)) AS review_id_arr, count(*) AS reviews FROM reviews GROUP BY product_id
