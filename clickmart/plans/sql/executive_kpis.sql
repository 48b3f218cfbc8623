-- requires: star
SELECT CAST(sum(sales_amount_usd) AS DECIMAL(38,9)) AS revenue_usd, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_key) AS customers, CAST(sum(order_qty) AS BIGINT) AS units, count(*) AS lines
FROM fact_sales_order_detail
