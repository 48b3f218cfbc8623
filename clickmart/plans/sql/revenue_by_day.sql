-- requires: star
SELECT order_date, CAST(sum(sales_amount_usd) AS DECIMAL(38,9)) AS revenue_usd, count(DISTINCT order_id) AS orders,
    CAST(sum(order_qty) AS BIGINT) AS units
FROM fact_sales_order_detail GROUP BY order_date
