SELECT duns, staged_id, ref_date, load_timestamp, primary_name, registered_name, sic_id,
    primary_address_country, postal_code
FROM current_companies
