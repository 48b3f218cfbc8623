-- requires: star
SELECT 'duplicate_sales_order_detail_key' AS test_name, CAST(sales_order_detail_key AS VARCHAR) AS failed_value, count(*) AS total_rows
FROM fact_sales_order_detail WHERE sales_order_detail_key IS NOT NULL GROUP BY sales_order_detail_key HAVING count(*) > 1
UNION ALL SELECT 'null_customer_key', CAST(sales_order_detail_key AS VARCHAR), 1 FROM fact_sales_order_detail WHERE customer_key IS NULL
UNION ALL SELECT 'null_date_key', CAST(sales_order_detail_key AS VARCHAR), 1 FROM fact_sales_order_detail WHERE date_key IS NULL
UNION ALL SELECT 'null_location_key', CAST(sales_order_detail_key AS VARCHAR), 1 FROM fact_sales_order_detail WHERE location_key IS NULL
UNION ALL SELECT 'null_device_key', CAST(sales_order_detail_key AS VARCHAR), 1 FROM fact_sales_order_detail WHERE device_key IS NULL
UNION ALL SELECT 'null_store_key', CAST(sales_order_detail_key AS VARCHAR), 1 FROM fact_sales_order_detail WHERE store_key IS NULL
UNION ALL SELECT 'null_currency_key', CAST(sales_order_detail_key AS VARCHAR), 1 FROM fact_sales_order_detail WHERE currency_key IS NULL
UNION ALL SELECT 'negative_sales_amount', CAST(sales_order_detail_key AS VARCHAR), 1 FROM fact_sales_order_detail WHERE sales_amount < 0
UNION ALL SELECT 'negative_sales_amount_usd', CAST(sales_order_detail_key AS VARCHAR), 1 FROM fact_sales_order_detail WHERE sales_amount_usd < 0
