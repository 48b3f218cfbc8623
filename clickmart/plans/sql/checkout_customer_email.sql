-- requires: star
SELECT customer_id, max(CASE WHEN rk = 1 THEN email_address END) AS email_address
FROM (SELECT customer_id, email_address, CASE WHEN email_address IS NOT NULL THEN ROW_NUMBER() OVER (
          PARTITION BY customer_id, email_address IS NOT NULL ORDER BY time_stamp DESC NULLS LAST, event_id DESC) END AS rk
      FROM stg_checkout_success WHERE customer_id IS NOT NULL)
GROUP BY customer_id
