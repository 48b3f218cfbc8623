SELECT * FROM (
    SELECT 'raw_event' AS table_name, c AS column_name, total_rows, null_count, distinct_count FROM (
        SELECT count(*) AS total_rows,
            count(*) - count(event_id) AS n1, count(DISTINCT event_id) AS d1,
            count(*) - count(collection) AS n2, count(DISTINCT collection) AS d2,
            count(*) - count(time_stamp) AS n3,
            count(*) - count(ip) AS n4, count(DISTINCT ip) AS d4,
            count(*) - count(user_id_db) AS n5, count(DISTINCT user_id_db) AS d5,
            count(*) - count(device_id) AS n6,
            count(*) - count(store_id) AS n7,
            count(*) - count(product_id) AS n8, count(DISTINCT product_id) AS d8,
            count(*) - count(order_id) AS n9, count(DISTINCT order_id) AS d9
        FROM raw_event) t,
    LATERAL (VALUES ('event_id', n1, d1), ('collection', n2, d2), ('time_stamp', n3, NULL), ('ip', n4, d4),
                    ('user_id_db', n5, d5), ('device_id', n6, NULL), ('store_id', n7, NULL), ('product_id', n8, d8),
                    ('order_id', n9, d9)) v(c, null_count, distinct_count)
    UNION ALL
    SELECT 'raw_ip_location', c, total_rows, null_count, distinct_count FROM (
        SELECT count(*) AS total_rows, count(*) - count(ip) AS n1, count(DISTINCT ip) AS d1,
            count(*) - count(country_code) AS n2, count(DISTINCT country_code) AS d2,
            count(*) - count(country_name) AS n3, count(DISTINCT country_name) AS d3,
            count(*) - count(region) AS n4, count(DISTINCT region) AS d4,
            count(*) - count(city) AS n5, count(DISTINCT city) AS d5 FROM raw_ip_location) t,
    LATERAL (VALUES ('ip', n1, d1), ('country_code', n2, d2), ('country_name', n3, d3), ('region', n4, d4), ('city', n5, d5)) v(c, null_count, distinct_count)
    UNION ALL
    SELECT 'raw_product', c, total_rows, null_count, distinct_count FROM (
        SELECT count(*) AS total_rows, count(*) - count(product_id) AS n1, count(DISTINCT product_id) AS d1,
            count(*) - count(product_name) AS n2, count(DISTINCT product_name) AS d2,
            count(*) - count(url) AS n3,
            count(*) - count(status_code) AS n4, count(DISTINCT status_code) AS d4,
            count(*) - count(status) AS n5, count(DISTINCT status) AS d5 FROM raw_product) t,
    LATERAL (VALUES ('product_id', n1, d1), ('product_name', n2, d2), ('url', n3, NULL), ('status_code', n4, d4), ('status', n5, d5)) v(c, null_count, distinct_count)
)
