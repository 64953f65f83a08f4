SELECT load_timestamp, duns, stock_name, country, exchange_name FROM company_listings
