SELECT DISTINCT ip FROM raw_event WHERE ip IS NOT NULL AND ip <> ''
