-- requires: star
SELECT event_id, order_id, cart_product_index, product_id, order_qty, unit_price, currency_code FROM cart_lines
