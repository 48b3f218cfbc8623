-- requires: star
SELECT * FROM dim_date
