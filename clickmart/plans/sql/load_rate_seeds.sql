SELECT currency_code, rate_month, exchange_rate_to_usd FROM exchange_rate_monthly
