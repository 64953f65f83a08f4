SELECT duns, listing_no, ref_date, primary_name, stock_name, country, exchange_name FROM current_listings
