-- requires: star
SELECT s.store_id, f.currency_code, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, count(*) AS lines,
    CAST(sum(f.sales_amount) AS DECIMAL(38,9)) AS sales_amount, CAST(sum(f.sales_amount_usd) AS DECIMAL(38,9)) AS revenue_usd,
    count(*) FILTER (WHERE f.sales_amount_usd IS NULL) AS unconverted_lines
FROM fact_sales_order_detail f LEFT JOIN dim_store s ON s.store_key = f.store_key GROUP BY 1, 2, 3
