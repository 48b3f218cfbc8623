-- requires: star
SELECT * FROM dim_location
