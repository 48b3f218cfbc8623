-- requires: star
SELECT raw_currency, any_value(currency_code) AS currency_code, count(*) AS lines,
    any_value(currency_code) IN ('AUD','BGN','BOB','BRL','CAD','CHF','CLP','COP','CRC','CZK','DOP','EUR','GBP','GTQ','HKD',
        'HRK','HUF','INR','JPY','KWD','MXN','NZD','PEN','PHP','PLN','PYG','RON','RSD','SEK','SGD','TRY','USD','UYU','VND') AS mapped
FROM (SELECT DISTINCT event_id, cart_product_index, raw_currency, currency_code FROM cart_lines) GROUP BY raw_currency
