-- requires: star
SELECT * FROM dim_device
