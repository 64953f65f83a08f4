SELECT staged_id, ref_date, raw_data.duns AS duns,
    missing_paths = ['primaryAddress.addressRegion.name'] AS released,
    if(released, coalesce(len(raw_data.industryCodes), 0), 0) AS industry_rows,
    if(released, coalesce(len(raw_data.stockExchanges), 0), 0) AS stock_rows
FROM company_documents
WHERE len(missing_paths) > 0
