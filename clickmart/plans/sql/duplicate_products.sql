SELECT product_id, count(*) AS row_count, count(*) FILTER (WHERE status = 'success') AS success_rows,
    count(DISTINCT product_name) AS distinct_names
FROM raw_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
