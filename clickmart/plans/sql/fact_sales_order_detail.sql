-- requires: star
SELECT * FROM fact_sales_order_detail
