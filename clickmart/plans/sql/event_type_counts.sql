SELECT collection, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events FROM raw_event GROUP BY collection
UNION ALL SELECT '__total__', count(*), count(DISTINCT event_id) FROM raw_event
