-- requires: star
SELECT 'fact_sales_order_detail.customer_key' AS relation, c.customer_key AS key_value, count(*) AS rows FROM fact_sales_order_detail c
WHERE c.customer_key IS NOT NULL AND c.customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL) GROUP BY c.customer_key
UNION ALL
SELECT 'fact_sales_order_detail.product_key' AS relation, c.product_key AS key_value, count(*) AS rows FROM fact_sales_order_detail c
WHERE c.product_key IS NOT NULL AND c.product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL) GROUP BY c.product_key
UNION ALL
SELECT 'fact_sales_order_detail.location_key' AS relation, c.location_key AS key_value, count(*) AS rows FROM fact_sales_order_detail c
WHERE c.location_key IS NOT NULL AND c.location_key NOT IN (SELECT location_key FROM dim_location WHERE location_key IS NOT NULL) GROUP BY c.location_key
UNION ALL
SELECT 'fact_sales_order_detail.device_key' AS relation, c.device_key AS key_value, count(*) AS rows FROM fact_sales_order_detail c
WHERE c.device_key IS NOT NULL AND c.device_key NOT IN (SELECT device_key FROM dim_device WHERE device_key IS NOT NULL) GROUP BY c.device_key
UNION ALL
SELECT 'fact_sales_order_detail.store_key' AS relation, c.store_key AS key_value, count(*) AS rows FROM fact_sales_order_detail c
WHERE c.store_key IS NOT NULL AND c.store_key NOT IN (SELECT store_key FROM dim_store WHERE store_key IS NOT NULL) GROUP BY c.store_key
UNION ALL
SELECT 'fact_sales_order_detail.currency_key' AS relation, c.currency_key AS key_value, count(*) AS rows FROM fact_sales_order_detail c
WHERE c.currency_key IS NOT NULL AND c.currency_key NOT IN (SELECT currency_key FROM dim_currency WHERE currency_key IS NOT NULL) GROUP BY c.currency_key
UNION ALL
SELECT 'fact_exchange_rate.currency_key' AS relation, c.currency_key AS key_value, count(*) AS rows FROM fact_exchange_rate c
WHERE c.currency_key IS NOT NULL AND c.currency_key NOT IN (SELECT currency_key FROM dim_currency WHERE currency_key IS NOT NULL) GROUP BY c.currency_key
UNION ALL
SELECT 'fact_exchange_rate.date_key' AS relation, c.date_key AS key_value, count(*) AS rows FROM fact_exchange_rate c
WHERE c.date_key IS NOT NULL AND c.date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL) GROUP BY c.date_key
