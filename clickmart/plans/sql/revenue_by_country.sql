-- requires: star
SELECT l.country_name, CAST(sum(f.sales_amount_usd) AS DECIMAL(38,9)) AS revenue_usd, count(DISTINCT f.order_id) AS orders,
    count(*) AS lines
FROM fact_sales_order_detail f LEFT JOIN dim_location l ON l.location_key = f.location_key GROUP BY l.country_name
