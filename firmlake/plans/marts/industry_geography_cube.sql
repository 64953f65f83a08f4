SELECT grouping(primary_address_country, sic_id, business_entity_type)::INT AS rolled_up,
    primary_address_country AS country, sic_id, business_entity_type AS entity_type,
    count(*) AS companies, count(*) FILTER (len(stocks) > 0) AS listed, listed / companies AS listed_share
FROM current_companies
GROUP BY CUBE (primary_address_country, sic_id, business_entity_type)
HAVING count(*) > 0
