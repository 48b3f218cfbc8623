SELECT event_id, any_value(collection) AS collection, any_value(time_stamp) AS time_stamp, count(*) AS copies
FROM raw_event GROUP BY event_id
