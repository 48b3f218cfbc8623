-- Staging, dimensions and the sales fact as DuckDB common table expressions.
stg_checkout_success AS (
    SELECT event_id, order_id, user_id_db AS customer_id, store_id, device_id, ip AS ip_address, time_stamp,
        make_timestamp(time_stamp * 1000000) AS event_timestamp,
        CAST(make_timestamp(time_stamp * 1000000) AS DATE) AS order_date,
        CASE WHEN regexp_full_match(local_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
             THEN try_strptime(local_time, '%Y-%m-%d %H:%M:%S') END AS order_datetime_local,
        current_url, referrer_url, email_address, user_agent, resolution, cart_products
    FROM raw_event WHERE collection = 'checkout_success'
),
-- Currency texts as carts write them, and their ISO codes.
currency_alias(name, code) AS (VALUES
    ('$', 'USD'), ('USD $', 'USD'), ('USD', 'USD'),
    ('€', 'EUR'), ('EUR', 'EUR'),
    ('£', 'GBP'), ('GBP', 'GBP'),
    ('CHF', 'CHF'),
    ('AU $', 'AUD'), ('AUD', 'AUD'),
    ('CAD $', 'CAD'), ('CAD', 'CAD'),
    ('NZD $', 'NZD'), ('NZD', 'NZD'),
    ('SGD $', 'SGD'), ('SGD', 'SGD'),
    ('HKD $', 'HKD'), ('HKD', 'HKD'),
    ('MXN $', 'MXN'), ('MXN', 'MXN'),
    ('KČ', 'CZK'), ('Kč', 'CZK'),
    ('FT', 'HUF'), ('Ft', 'HUF'),
    ('ZŁ', 'PLN'), ('zł', 'PLN'),
    ('DIN.', 'RSD'), ('din.', 'RSD'),
    ('₫', 'VND'),
    ('KN', 'HRK'), ('kn', 'HRK'),
    ('ЛВ.', 'BGN'), ('лв.', 'BGN'),
    ('R$', 'BRL'), ('BRL', 'BRL'),
    ('₹', 'INR'), ('INR', 'INR'),
    ('￥', 'JPY'), ('¥', 'JPY'),
    ('₺', 'TRY'), ('TRY', 'TRY'),
    ('₱', 'PHP'),
    ('₲', 'PYG'),
    ('BOB Bs', 'BOB'), ('BOB BS', 'BOB'),
    ('COP $', 'COP'),
    ('CRC ₡', 'CRC'),
    ('GTQ Q', 'GTQ'),
    ('PEN S/.', 'PEN'),
    ('DOP $', 'DOP'),
    ('CLP', 'CLP'),
    ('UYU', 'UYU'),
    ('د.ك.‏', 'KWD'), ('د.ك', 'KWD'),
    ('KR', 'SEK'), ('kr', 'SEK')
),
cart_items AS (
    SELECT s.*, i - 1 AS cart_product_index, cart_products[i] AS item
    FROM (SELECT *, generate_subscripts(cart_products, 1) AS i FROM stg_checkout_success) s
),
cart_lines AS (
    SELECT event_id, order_id, customer_id, store_id, device_id, ip_address, event_timestamp, order_date,
        order_datetime_local, CAST(cart_product_index AS BIGINT) AS cart_product_index,
        item.product_id AS product_id, item.amount AS order_qty,
        CASE WHEN length(k) > 0 AND k <> '.' AND length(k) - length(replace(k, '.', '')) <= 1
             THEN TRY_CAST(k AS DECIMAL(38,9)) END AS unit_price,
        CASE WHEN c IS NULL OR c = '' THEN 'UNKNOWN' WHEN upper(c) = 'LEI' THEN 'RON'
             ELSE coalesce(alias.code, upper(c)) END AS currency_code,
        item.price AS raw_price, item.currency AS raw_currency
    FROM (SELECT *, regexp_replace(item.price, '[^0-9.]', '', 'g') AS k,
                 regexp_replace(item.currency, '^\s+|\s+$', '', 'g') AS c FROM cart_items) lines
    LEFT JOIN currency_alias alias ON alias.name = lines.c
),
stg_ip_location AS (
    SELECT ip AS ip_address, country_code, country_name, region AS region_name, city AS city_name
    FROM raw_ip_location WHERE ip IS NOT NULL
),
stg_product AS (
    SELECT product_id, product_name, url AS product_url, final_url FROM raw_product WHERE product_id IS NOT NULL
),
dim_customer AS (
    SELECT ROW_NUMBER() OVER (ORDER BY customer_id) AS customer_key, customer_id,
        lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_address,
        make_timestamp(first_ts * 1000000) AS valid_from, TIMESTAMP '3000-01-01 00:00:00' AS valid_to, TRUE AS is_current
    FROM (
        SELECT user_id_db AS customer_id, min(time_stamp) AS first_ts,
            max(CASE WHEN rk = 1 THEN email_address END) AS email
        FROM (SELECT user_id_db, time_stamp, email_address,
                     CASE WHEN email_address IS NOT NULL THEN ROW_NUMBER() OVER (
                         PARTITION BY user_id_db, email_address IS NOT NULL
                         ORDER BY time_stamp DESC NULLS LAST, event_id DESC) END AS rk
              FROM raw_event WHERE user_id_db IS NOT NULL)
        GROUP BY user_id_db
    )
),
dim_device AS (
    SELECT ROW_NUMBER() OVER (ORDER BY device_id) AS device_key, device_id, user_agent, resolution AS screen_resolution,
        make_timestamp(first_ts * 1000000) AS first_seen_at, make_timestamp(last_ts * 1000000) AS last_seen_at
    FROM (
        SELECT device_id, min(time_stamp) OVER (PARTITION BY device_id) AS first_ts,
            max(time_stamp) OVER (PARTITION BY device_id) AS last_ts, user_agent, resolution
        FROM raw_event WHERE device_id IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY time_stamp DESC NULLS LAST, event_id DESC) = 1
    )
),
store_rows AS (
    SELECT store_id, time_stamp, event_id,
        NULLIF(regexp_extract(current_url, 'https?://([^/]*)', 1), '') AS domain
    FROM raw_event WHERE store_id IS NOT NULL
),
dim_store AS (
    SELECT ROW_NUMBER() OVER (ORDER BY s.store_id) AS store_key, s.store_id,
        CASE
            WHEN contains(d.domain, 'gemvaro.co.uk') THEN 'Gemvaro UK'
            WHEN contains(d.domain, 'gemvaro.fr') THEN 'Gemvaro France'
            WHEN contains(d.domain, 'gemvaro.de') THEN 'Gemvaro Germany'
            WHEN contains(d.domain, 'gemvaro.it') THEN 'Gemvaro Italy'
            WHEN contains(d.domain, 'gemvaro.es') THEN 'Gemvaro Spain'
            WHEN contains(d.domain, 'gemvaro.nl') THEN 'Gemvaro Netherlands'
            WHEN contains(d.domain, 'gemvaro.se') THEN 'Gemvaro Sweden'
            WHEN contains(d.domain, 'gemvaro.com') THEN 'Gemvaro Global'
            ELSE 'Gemvaro Store ' || s.store_id
        END AS store_name,
        d.domain AS store_domain,
        make_timestamp(s.first_ts * 1000000) AS first_seen_at, make_timestamp(s.last_ts * 1000000) AS last_seen_at
    FROM (SELECT store_id, min(time_stamp) AS first_ts, max(time_stamp) AS last_ts FROM store_rows GROUP BY store_id) s
    LEFT JOIN (
        SELECT store_id, domain FROM store_rows WHERE domain IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY time_stamp DESC NULLS LAST, event_id DESC) = 1
    ) d ON d.store_id = s.store_id
),
product_universe AS (
    SELECT DISTINCT product_id FROM (
        SELECT product_id FROM raw_event
        UNION ALL SELECT viewing_product_id FROM raw_event
        UNION ALL SELECT unnest(cart_products).product_id FROM raw_event
    ) WHERE product_id IS NOT NULL
),
dim_product AS (
    SELECT ROW_NUMBER() OVER (ORDER BY u.product_id) AS product_key, u.product_id,
        COALESCE(a.product_name, 'Unknown Product ' || u.product_id) AS product_name, a.product_url, a.final_url
    FROM product_universe u
    LEFT JOIN (
        SELECT * FROM stg_product
        QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id
            ORDER BY product_name DESC NULLS LAST, product_url DESC NULLS LAST, final_url DESC NULLS LAST) = 1
    ) a ON a.product_id = u.product_id
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS full_date,
        CAST(year(d) AS BIGINT) AS year_number, CAST(quarter(d) AS BIGINT) AS quarter_number,
        CAST(month(d) AS BIGINT) AS month_number, strftime(d, '%B') AS month_name,
        CAST(day(d) AS BIGINT) AS day_number, strftime(d, '%A') AS weekday_name, isodow(d) IN (6, 7) AS is_weekend
    FROM (
        SELECT DISTINCT d FROM (
            SELECT CAST(make_timestamp(time_stamp * 1000000) AS DATE) AS d FROM raw_event WHERE time_stamp IS NOT NULL
            UNION ALL SELECT rate_month FROM exchange_rate_monthly
        )
    )
),
dim_location AS (
    SELECT ROW_NUMBER() OVER (ORDER BY cc, cn, rn, ci) AS location_key,
        NULLIF(cc, '') AS country_code, NULLIF(cn, '') AS country_name, NULLIF(rn, '') AS region_name, NULLIF(ci, '') AS city_name
    FROM (SELECT DISTINCT COALESCE(country_code, '') AS cc, COALESCE(country_name, '') AS cn,
                 COALESCE(region_name, '') AS rn, COALESCE(city_name, '') AS ci FROM stg_ip_location)
),
dim_currency AS (
    SELECT ROW_NUMBER() OVER (ORDER BY currency_code) AS currency_key, currency_code,
        CASE currency_code
            WHEN 'AUD' THEN 'Australian Dollar' WHEN 'BGN' THEN 'Bulgarian Lev' WHEN 'BOB' THEN 'Bolivian Boliviano'
            WHEN 'BRL' THEN 'Brazilian Real' WHEN 'CAD' THEN 'Canadian Dollar' WHEN 'CHF' THEN 'Swiss Franc'
            WHEN 'CLP' THEN 'Chilean Peso' WHEN 'COP' THEN 'Colombian Peso' WHEN 'CRC' THEN 'Costa Rican Colón'
            WHEN 'CZK' THEN 'Czech Koruna' WHEN 'DOP' THEN 'Dominican Peso' WHEN 'EUR' THEN 'Euro'
            WHEN 'GBP' THEN 'British Pound' WHEN 'GTQ' THEN 'Guatemalan Quetzal' WHEN 'HKD' THEN 'Hong Kong Dollar'
            WHEN 'HRK' THEN 'Croatian Kuna' WHEN 'HUF' THEN 'Hungarian Forint' WHEN 'INR' THEN 'Indian Rupee'
            WHEN 'JPY' THEN 'Japanese Yen' WHEN 'KWD' THEN 'Kuwaiti Dinar' WHEN 'MXN' THEN 'Mexican Peso'
            WHEN 'NZD' THEN 'New Zealand Dollar' WHEN 'PEN' THEN 'Peruvian Sol' WHEN 'PHP' THEN 'Philippine Peso'
            WHEN 'PLN' THEN 'Polish Zloty' WHEN 'PYG' THEN 'Paraguayan Guaraní' WHEN 'RON' THEN 'Romanian Leu'
            WHEN 'RSD' THEN 'Serbian Dinar' WHEN 'SEK' THEN 'Swedish Krona' WHEN 'SGD' THEN 'Singapore Dollar'
            WHEN 'TRY' THEN 'Turkish Lira' WHEN 'USD' THEN 'US Dollar' WHEN 'UYU' THEN 'Uruguayan Peso'
            WHEN 'VND' THEN 'Vietnamese Dong' WHEN 'UNKNOWN' THEN 'Unknown Currency'
            ELSE currency_code || ' Currency' END AS currency_name,
        CASE currency_code
            WHEN 'USD' THEN '$' WHEN 'EUR' THEN '€' WHEN 'GBP' THEN '£' WHEN 'JPY' THEN '¥' WHEN 'VND' THEN '₫'
            WHEN 'INR' THEN '₹' WHEN 'TRY' THEN '₺' WHEN 'BRL' THEN 'R$' ELSE currency_code END AS currency_symbol
    FROM (SELECT DISTINCT currency_code FROM (SELECT currency_code FROM cart_lines UNION ALL SELECT currency_code FROM exchange_rate_monthly))
),
fact_exchange_rate AS (
    SELECT ROW_NUMBER() OVER (ORDER BY r.currency_code, r.rate_month) AS exchange_rate_key, c.currency_key,
        CAST(strftime(r.rate_month, '%Y%m%d') AS BIGINT) AS date_key, r.currency_code, r.rate_month,
        CAST(r.exchange_rate_to_usd AS DECIMAL(38,9)) AS exchange_rate_to_usd
    FROM exchange_rate_monthly r LEFT JOIN dim_currency c ON c.currency_code = r.currency_code
),
ip_location_key AS (
    SELECT p.ip_address, l.location_key
    FROM (
        SELECT * FROM stg_ip_location
        QUALIFY ROW_NUMBER() OVER (PARTITION BY ip_address ORDER BY country_code DESC NULLS LAST,
            country_name DESC NULLS LAST, region_name DESC NULLS LAST, city_name DESC NULLS LAST) = 1
    ) p
    LEFT JOIN dim_location l
      ON COALESCE(p.country_code, '') = COALESCE(l.country_code, '') AND COALESCE(p.country_name, '') = COALESCE(l.country_name, '')
     AND COALESCE(p.region_name, '') = COALESCE(l.region_name, '') AND COALESCE(p.city_name, '') = COALESCE(l.city_name, '')
),
purchase_lines AS (
    SELECT DISTINCT event_id, order_id, customer_id, store_id, device_id, ip_address, event_timestamp, order_date,
        order_datetime_local, cart_product_index, product_id, order_qty, unit_price, currency_code
    FROM cart_lines WHERE product_id IS NOT NULL
),
fact_sales_order_detail AS (
    SELECT
        (('0x' || substr(md5(l.event_id || '|' || CAST(l.cart_product_index AS VARCHAR)), 1, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS sales_order_detail_key,
        cu.customer_key, p.product_key, CAST(strftime(l.order_date, '%Y%m%d') AS BIGINT) AS date_key,
        COALESCE(ik.location_key, (SELECT max(location_key) FROM dim_location
            WHERE country_code IS NULL AND country_name IS NULL AND region_name IS NULL AND city_name IS NULL)) AS location_key,
        dv.device_key, st.store_key, cy.currency_key, l.order_id, l.event_id, l.cart_product_index, l.ip_address,
        l.currency_code, l.order_qty, l.unit_price,
        CAST(CAST(l.unit_price AS DECIMAL(27,9)) * CAST(l.order_qty AS DECIMAL(10,0)) AS DECIMAL(38,9)) AS sales_amount,
        CAST(r.exchange_rate_to_usd AS DECIMAL(38,9)) AS exchange_rate_to_usd,
        CAST(round(CAST(l.unit_price AS DECIMAL(24,9)) * r.exchange_rate_to_usd, 9) AS DECIMAL(38,9)) AS unit_price_usd,
        CAST(round(CAST(CAST(l.unit_price AS DECIMAL(27,9)) * CAST(l.order_qty AS DECIMAL(10,0)) AS DECIMAL(24,9))
                   * r.exchange_rate_to_usd, 9) AS DECIMAL(38,9)) AS sales_amount_usd,
        l.order_date, l.event_timestamp AS order_datetime_utc, l.order_datetime_local,
        strftime(l.order_datetime_local, '%H:%M:%S') AS order_time_local
    FROM purchase_lines l
    LEFT JOIN dim_customer cu ON cu.customer_id = l.customer_id
    LEFT JOIN dim_product p ON p.product_id = l.product_id
    LEFT JOIN dim_device dv ON dv.device_id = l.device_id
    LEFT JOIN dim_store st ON st.store_id = l.store_id
    LEFT JOIN dim_currency cy ON cy.currency_code = l.currency_code
    LEFT JOIN ip_location_key ik ON ik.ip_address = l.ip_address
    LEFT JOIN exchange_rate_monthly r ON r.currency_code = l.currency_code AND r.rate_month = date_trunc('month', l.order_date)
)
