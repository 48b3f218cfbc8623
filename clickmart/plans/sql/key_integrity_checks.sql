-- requires: star
SELECT *, null_rows = 0 AND duplicate_values = 0 AS passed FROM (
SELECT 'dim_customer' AS model, 'customer_key' AS key_columns, count(*) FILTER (WHERE customer_key IS NULL) AS null_rows,
    (SELECT count(*) FROM (SELECT 1 FROM dim_customer WHERE NOT (customer_key IS NULL) GROUP BY customer_key HAVING count(*) > 1)) AS duplicate_values FROM dim_customer
UNION ALL
SELECT 'dim_product' AS model, 'product_key' AS key_columns, count(*) FILTER (WHERE product_key IS NULL) AS null_rows,
    (SELECT count(*) FROM (SELECT 1 FROM dim_product WHERE NOT (product_key IS NULL) GROUP BY product_key HAVING count(*) > 1)) AS duplicate_values FROM dim_product
UNION ALL
SELECT 'dim_date' AS model, 'date_key' AS key_columns, count(*) FILTER (WHERE date_key IS NULL) AS null_rows,
    (SELECT count(*) FROM (SELECT 1 FROM dim_date WHERE NOT (date_key IS NULL) GROUP BY date_key HAVING count(*) > 1)) AS duplicate_values FROM dim_date
UNION ALL
SELECT 'dim_location' AS model, 'location_key' AS key_columns, count(*) FILTER (WHERE location_key IS NULL) AS null_rows,
    (SELECT count(*) FROM (SELECT 1 FROM dim_location WHERE NOT (location_key IS NULL) GROUP BY location_key HAVING count(*) > 1)) AS duplicate_values FROM dim_location
UNION ALL
SELECT 'dim_device' AS model, 'device_key' AS key_columns, count(*) FILTER (WHERE device_key IS NULL) AS null_rows,
    (SELECT count(*) FROM (SELECT 1 FROM dim_device WHERE NOT (device_key IS NULL) GROUP BY device_key HAVING count(*) > 1)) AS duplicate_values FROM dim_device
UNION ALL
SELECT 'dim_store' AS model, 'store_key' AS key_columns, count(*) FILTER (WHERE store_key IS NULL) AS null_rows,
    (SELECT count(*) FROM (SELECT 1 FROM dim_store WHERE NOT (store_key IS NULL) GROUP BY store_key HAVING count(*) > 1)) AS duplicate_values FROM dim_store
UNION ALL
SELECT 'dim_currency' AS model, 'currency_key' AS key_columns, count(*) FILTER (WHERE currency_key IS NULL) AS null_rows,
    (SELECT count(*) FROM (SELECT 1 FROM dim_currency WHERE NOT (currency_key IS NULL) GROUP BY currency_key HAVING count(*) > 1)) AS duplicate_values FROM dim_currency
UNION ALL
SELECT 'fact_exchange_rate' AS model, 'exchange_rate_key' AS key_columns, count(*) FILTER (WHERE exchange_rate_key IS NULL) AS null_rows,
    (SELECT count(*) FROM (SELECT 1 FROM fact_exchange_rate WHERE NOT (exchange_rate_key IS NULL) GROUP BY exchange_rate_key HAVING count(*) > 1)) AS duplicate_values FROM fact_exchange_rate
UNION ALL
SELECT 'fact_sales_order_detail' AS model, 'sales_order_detail_key' AS key_columns, count(*) FILTER (WHERE sales_order_detail_key IS NULL) AS null_rows,
    (SELECT count(*) FROM (SELECT 1 FROM fact_sales_order_detail WHERE NOT (sales_order_detail_key IS NULL) GROUP BY sales_order_detail_key HAVING count(*) > 1)) AS duplicate_values FROM fact_sales_order_detail
UNION ALL
SELECT 'fact_exchange_rate', 'currency_key, date_key', count(*) FILTER (WHERE currency_key IS NULL OR date_key IS NULL),
    (SELECT count(*) FROM (SELECT 1 FROM fact_exchange_rate WHERE currency_key IS NOT NULL AND date_key IS NOT NULL
                           GROUP BY currency_key, date_key HAVING count(*) > 1)) FROM fact_exchange_rate
)
