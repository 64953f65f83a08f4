SELECT duns, primary_name, count(*) AS listings, count(DISTINCT exchange_name) AS exchanges,
    count(DISTINCT country) AS countries,
    coalesce(string_agg(DISTINCT stock_name, ',' ORDER BY stock_name), '') AS tickers
FROM current_listings
GROUP BY duns, primary_name
