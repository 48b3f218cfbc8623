SELECT count(*) AS total_event_rows_with_ip, count(*) FILTER (WHERE l.ip IS NULL) AS unmatched_ip_rows,
    count(*) FILTER (WHERE l.ip IS NOT NULL) AS matched_ip_rows
FROM raw_event e LEFT JOIN raw_ip_location l ON l.ip = e.ip WHERE e.ip IS NOT NULL
