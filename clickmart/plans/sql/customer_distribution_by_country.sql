-- requires: star
SELECT l.country_name, count(DISTINCT f.customer_key) AS customers
FROM fact_sales_order_detail f LEFT JOIN dim_location l ON l.location_key = f.location_key GROUP BY l.country_name
