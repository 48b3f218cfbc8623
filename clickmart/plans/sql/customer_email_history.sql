WITH ev AS (
    SELECT DISTINCT user_id_db AS customer_id, event_id, time_stamp,
        lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')) AS email
    FROM raw_event WHERE user_id_db IS NOT NULL AND email_address IS NOT NULL AND time_stamp IS NOT NULL
), marked AS (
    SELECT *, lag(email) OVER (PARTITION BY customer_id ORDER BY time_stamp, event_id) AS prev FROM ev
), starts AS (
    SELECT customer_id, email AS email_address, make_timestamp(time_stamp * 1000000) AS valid_from, time_stamp, event_id
    FROM marked WHERE prev IS NULL OR prev <> email
)
SELECT customer_id, email_address, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY time_stamp, event_id) AS valid_to,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY time_stamp, event_id) IS NULL AS is_current
FROM starts
