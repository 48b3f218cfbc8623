WITH ev AS (
    SELECT DISTINCT event_id, collection, time_stamp, device_id, product_id, viewing_product_id, email_address
    FROM raw_event WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
),
adds AS (
    SELECT *, CASE WHEN coalesce(product_id, '') = '' THEN viewing_product_id ELSE product_id END AS product
    FROM ev a WHERE collection = 'add_to_cart_action'
      AND NOT EXISTS (SELECT 1 FROM ev c WHERE c.collection = 'checkout_success' AND c.device_id = a.device_id AND c.time_stamp >= a.time_stamp)
),
mails AS (
    SELECT device_id, lower(trim(email_address)) AS email,
        row_number() OVER (PARTITION BY device_id ORDER BY time_stamp DESC, event_id DESC) AS place
    FROM ev WHERE trim(coalesce(email_address, '')) <> ''
)
SELECT a.device_id, a.product AS product_id, count(*) AS adds, make_timestamp(max(a.time_stamp) * 1000000) AS last_added_at, any_value(m.email) AS email_address
FROM adds a LEFT JOIN mails m ON m.device_id = a.device_id AND m.place = 1
WHERE a.product <> '' GROUP BY ALL
