SELECT load_timestamp, duns, global_duns, entry.primaryName AS primary_name, entry.startDate AS start_date,
    entry.primaryAddress.addressCountry.name AS address_country,
    entry.primaryAddress.addressLocality AS address_locality, entry.primaryAddress.postalCode AS postal_code,
    entry.primaryAddress.streetAddress.line1 AS street1, entry.primaryAddress.streetAddress.line2 AS street2,
    entry.primaryIndustryCode.usSicV4 AS sic_id, entry.primaryIndustryCode.usSicV4Description AS sic_description,
    hierarchy_level
FROM member_entries
