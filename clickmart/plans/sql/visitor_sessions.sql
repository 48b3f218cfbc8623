-- Visits per device: a gap of more than 1,800 seconds starts a new one.
WITH events AS (
    SELECT DISTINCT event_id, device_id, time_stamp, current_url, collection FROM raw_event
    WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN time_stamp - lag(time_stamp) OVER w <= 1800 THEN 0 ELSE 1 END AS opens
    FROM events WINDOW w AS (PARTITION BY device_id ORDER BY time_stamp, event_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY time_stamp, event_id) AS visit FROM marked
)
SELECT device_id, to_timestamp(min(time_stamp)) AS session_start, to_timestamp(max(time_stamp)) AS session_end,
       count(*) AS events, first(current_url ORDER BY time_stamp, event_id) AS landing_url,
       count(*) FILTER (collection = 'view_product_detail') AS product_views,
       count(*) FILTER (collection = 'add_to_cart_action') AS cart_adds,
       count(*) FILTER (collection = 'checkout_success') AS checkouts
FROM numbered GROUP BY device_id, visit
