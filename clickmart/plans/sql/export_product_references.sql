SELECT event_id, source_event,
    CASE WHEN source_event = 'product_view_all_recommend_clicked' THEN viewing_product_id
         WHEN product_id IS NULL OR product_id = '' THEN viewing_product_id ELSE product_id END AS product_id,
    CASE WHEN source_event = 'product_view_all_recommend_clicked' THEN referrer_url ELSE current_url END AS url
FROM (SELECT DISTINCT event_id, collection AS source_event, product_id, viewing_product_id, current_url, referrer_url
      FROM raw_event WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
          'add_to_cart_action', 'product_detail_recommendation_visible', 'product_detail_recommendation_noticed',
          'product_view_all_recommend_clicked'))
