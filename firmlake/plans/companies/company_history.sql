WITH states AS (
    SELECT *, [primary_name, registered_name, sic_id, primary_address_country, primary_address_street, postal_code] AS state
    FROM daily_companies
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY duns ORDER BY ref_date)
)
SELECT duns, ref_date AS valid_from, lead(ref_date) OVER (PARTITION BY duns ORDER BY ref_date) AS valid_to,
    primary_name, registered_name, sic_id, primary_address_country, primary_address_street, postal_code
FROM states
