SELECT staged_id, coalesce(listing_no, 0) AS listing_no, duns, stock_name, country, exchange_name
FROM valid_companies LEFT JOIN company_listings USING (staged_id, duns)
