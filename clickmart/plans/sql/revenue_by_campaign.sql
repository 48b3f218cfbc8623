-- requires: star
, touches AS (
    SELECT DISTINCT event_id, device_id, time_stamp, utm_source, utm_medium FROM raw_event
    WHERE utm_source NOT IN ('', 'False')
), bought AS (
    SELECT DISTINCT event_id, device_id, time_stamp FROM raw_event WHERE collection = 'checkout_success'
), credited AS (
    SELECT b.event_id, arg_max({'s': t.utm_source, 'm': t.utm_medium},
                               {'own': t.event_id = b.event_id, 'at': t.time_stamp, 'id': t.event_id}) AS campaign
    FROM bought b JOIN touches t
      ON t.event_id = b.event_id OR (t.device_id = b.device_id AND t.time_stamp <= b.time_stamp)
    GROUP BY b.event_id
)
SELECT campaign.s AS utm_source, campaign.m AS utm_medium, sum(sales_amount_usd) AS revenue_usd,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM fact_sales_order_detail LEFT JOIN credited USING (event_id) GROUP BY ALL
