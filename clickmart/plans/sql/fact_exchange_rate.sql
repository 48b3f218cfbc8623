-- requires: star
SELECT * FROM fact_exchange_rate
