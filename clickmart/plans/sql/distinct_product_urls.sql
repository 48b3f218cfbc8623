WITH refs AS (SELECT event_id, source_event,
        CASE WHEN source_event = 'product_view_all_recommend_clicked' THEN viewing_product_id
             WHEN product_id IS NULL OR product_id = '' THEN viewing_product_id ELSE product_id END AS product_id,
        CASE WHEN source_event = 'product_view_all_recommend_clicked' THEN referrer_url ELSE current_url END AS url,
        time_stamp
    FROM (SELECT DISTINCT event_id, collection AS source_event, product_id, viewing_product_id, current_url, referrer_url, time_stamp
          FROM raw_event WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
              'add_to_cart_action', 'product_detail_recommendation_visible', 'product_detail_recommendation_noticed',
              'product_view_all_recommend_clicked')))
SELECT product_id, url FROM (
        SELECT *, CASE source_event WHEN 'view_product_detail' THEN 1 WHEN 'select_product_option' THEN 2
            WHEN 'select_product_option_quality' THEN 3 WHEN 'add_to_cart_action' THEN 4
            WHEN 'product_detail_recommendation_visible' THEN 5 WHEN 'product_detail_recommendation_noticed' THEN 6
            ELSE 7 END AS priority
        FROM refs WHERE product_id IS NOT NULL AND product_id <> '' AND url IS NOT NULL AND url <> '')
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY priority, time_stamp NULLS LAST, event_id) = 1
