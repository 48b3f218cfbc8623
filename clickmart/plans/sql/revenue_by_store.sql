-- requires: star
SELECT f.store_key, s.store_id, s.store_name, s.store_domain, CAST(sum(f.sales_amount_usd) AS DECIMAL(38,9)) AS revenue_usd,
    count(DISTINCT f.order_id) AS orders
FROM fact_sales_order_detail f LEFT JOIN dim_store s ON s.store_key = f.store_key
GROUP BY f.store_key, s.store_id, s.store_name, s.store_domain
