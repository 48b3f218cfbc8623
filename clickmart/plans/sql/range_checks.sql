-- requires: star
SELECT *, failures = 0 AS passed FROM (
SELECT 'dim_date' AS model, 'month_number' AS column_name, count(*) FILTER (WHERE month_number < 1 OR month_number > 12) AS failures FROM dim_date
UNION ALL SELECT 'dim_date', 'quarter_number', count(*) FILTER (WHERE quarter_number < 1 OR quarter_number > 4) FROM dim_date
UNION ALL SELECT 'fact_exchange_rate', 'exchange_rate_to_usd', count(*) FILTER (WHERE exchange_rate_to_usd < 0) FROM fact_exchange_rate
UNION ALL SELECT 'fact_sales_order_detail', 'order_qty', count(*) FILTER (WHERE order_qty < 0) FROM fact_sales_order_detail
UNION ALL SELECT 'fact_sales_order_detail', 'sales_amount_usd', count(*) FILTER (WHERE sales_amount_usd < 0) FROM fact_sales_order_detail
)
