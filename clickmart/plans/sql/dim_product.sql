-- requires: star
SELECT * FROM dim_product
