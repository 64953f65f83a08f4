SELECT CASE grouping(country, exchange_name) WHEN 0 THEN 'exchange' WHEN 1 THEN 'country' ELSE 'total' END AS level,
    country, exchange_name, count(*) AS listings, count(DISTINCT duns) AS companies
FROM current_listings
GROUP BY ROLLUP (country, exchange_name)
