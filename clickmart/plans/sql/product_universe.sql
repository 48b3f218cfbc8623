-- requires: star
SELECT * FROM product_universe
