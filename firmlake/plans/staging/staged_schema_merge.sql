SELECT 'legacy' AS origin, staged_id, ref_date, raw_data.duns AS duns, raw_data.primaryName AS primary_name,
    raw_data.taxId AS tax_id, NULL AS legal_entity_identifier,
    raw_data.primaryAddress.postalCode::VARCHAR AS postal_code, NULL AS continent,
    raw_data.businessEntityType.dnbCode AS business_dnb_code, raw_data.industryCodes[1].code AS first_code,
    NULL AS first_type_dnb_code, NULL AS listings
FROM ods_datablocks_legacy
UNION ALL
SELECT 'current', staged_id, ref_date, raw_data.duns, raw_data.primaryName,
    NULL, raw_data.legalEntityIdentifier,
    raw_data.primaryAddress.postalCode, raw_data.primaryAddress.continentalRegion.name,
    raw_data.businessEntityType.dnbCode::VARCHAR, raw_data.industryCodes[1].code,
    raw_data.industryCodes[1].typeDnBCode, len(raw_data.stockExchanges)::INT
FROM ods_datablocks_raw
