-- requires: star
SELECT event_id, customer_id,
    CASE WHEN email_address IS NULL THEN NULL
         WHEN contains(email_address, '@') THEN
             substr(email_address, 1, least(2, length(email_address) - strpos(reverse(email_address), '@')))
             || '****@' || substr(email_address, length(email_address) - strpos(reverse(email_address), '@') + 2)
         ELSE '****' END AS email_address,
    CASE WHEN ip_address IS NULL THEN NULL
         WHEN regexp_full_match(ip_address, '[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+')
             THEN regexp_extract(ip_address, '^([0-9]+[.][0-9]+)', 1) || '.*.*'
         ELSE '****' END AS ip_address
FROM stg_checkout_success
