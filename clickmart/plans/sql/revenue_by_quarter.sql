-- requires: star
SELECT d.year_number, d.quarter_number, CAST(sum(f.sales_amount_usd) AS DECIMAL(38,9)) AS revenue_usd,
    count(DISTINCT f.order_id) AS orders, CAST(sum(f.order_qty) AS BIGINT) AS units
FROM fact_sales_order_detail f LEFT JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.year_number, d.quarter_number
