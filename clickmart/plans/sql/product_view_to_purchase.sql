-- requires: star
, refs AS (SELECT event_id, source_event,
        CASE WHEN source_event = 'product_view_all_recommend_clicked' THEN viewing_product_id
             WHEN product_id IS NULL OR product_id = '' THEN viewing_product_id ELSE product_id END AS product_id,
        CASE WHEN source_event = 'product_view_all_recommend_clicked' THEN referrer_url ELSE current_url END AS url,
        time_stamp
    FROM (SELECT DISTINCT event_id, collection AS source_event, product_id, viewing_product_id, current_url, referrer_url, time_stamp
          FROM raw_event WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
              'add_to_cart_action', 'product_detail_recommendation_visible', 'product_detail_recommendation_noticed',
              'product_view_all_recommend_clicked'))),
counts AS (
    SELECT product_id, count(DISTINCT event_id) FILTER (WHERE source_event = 'view_product_detail') AS views,
        count(DISTINCT event_id) FILTER (WHERE source_event = 'add_to_cart_action') AS cart_adds, 0 AS orders, 0 AS units
    FROM refs GROUP BY product_id
    UNION ALL
    SELECT product_id, 0, 0, count(DISTINCT event_id), COALESCE(sum(order_qty), 0)
    FROM (SELECT DISTINCT event_id, cart_product_index, product_id, order_qty FROM cart_lines) GROUP BY product_id
)
SELECT product_id, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
    CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units,
    CASE WHEN sum(views) > 0 THEN sum(orders) / sum(views) END AS view_to_order
FROM counts WHERE product_id IS NOT NULL AND product_id <> ''
GROUP BY product_id HAVING greatest(sum(views), sum(cart_adds), sum(orders), sum(units)) > 0
