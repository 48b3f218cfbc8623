-- requires: star
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, product_key, product_id, product_name, units
FROM (SELECT f.product_key, p.product_id, p.product_name, CAST(sum(f.order_qty) AS BIGINT) AS units
      FROM fact_sales_order_detail f LEFT JOIN dim_product p ON p.product_key = f.product_key
      GROUP BY f.product_key, p.product_id, p.product_name)
ORDER BY units DESC, product_id LIMIT 10
