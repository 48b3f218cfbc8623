-- requires: star
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue_usd DESC, product_id) AS INTEGER) AS rank, product_key, product_id, product_name, revenue_usd
FROM (SELECT f.product_key, p.product_id, p.product_name, CAST(sum(f.sales_amount_usd) AS DECIMAL(38,9)) AS revenue_usd
      FROM fact_sales_order_detail f LEFT JOIN dim_product p ON p.product_key = f.product_key
      WHERE f.sales_amount_usd IS NOT NULL GROUP BY f.product_key, p.product_id, p.product_name)
ORDER BY revenue_usd DESC, product_id LIMIT 10
