-- requires: star
SELECT event_id, cart_product_index, raw_price, unit_price,
    CASE WHEN raw_price IS NULL THEN 'null_price' WHEN unit_price IS NULL THEN 'unparsed' ELSE 'negative' END AS problem
FROM (SELECT DISTINCT event_id, cart_product_index, raw_price, unit_price FROM cart_lines)
WHERE raw_price IS NULL OR unit_price IS NULL OR contains(raw_price, '-')
