-- requires: star
SELECT currency_code, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
    CAST(sum(sales_amount) AS DECIMAL(38,9)) AS sales_amount
FROM fact_sales_order_detail WHERE exchange_rate_to_usd IS NULL GROUP BY 1, 2
