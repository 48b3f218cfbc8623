-- requires: star
SELECT * FROM dim_currency
