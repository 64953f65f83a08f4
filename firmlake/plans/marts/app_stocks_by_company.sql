SELECT duns, primary_name, primary_address_country, stock_name, country, exchange_name FROM current_listings
