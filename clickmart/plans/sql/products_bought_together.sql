-- Pairs of products in one checkout, with lift over independent purchases.
WITH items AS (
    SELECT DISTINCT event_id, unnest(cart_products).product_id AS product FROM raw_event WHERE collection = 'checkout_success'
), baskets AS (
    SELECT * FROM items WHERE product <> ''
), sold AS (
    SELECT product, count(*) AS n FROM baskets GROUP BY product
), pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_together
    FROM baskets a JOIN baskets b ON a.event_id = b.event_id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, baskets_together, a.n AS baskets_a, b.n AS baskets_b,
       baskets_together * (SELECT count(DISTINCT event_id) FROM baskets)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.product = product_a JOIN sold b ON b.product = product_b
