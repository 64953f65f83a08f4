WITH company_documents AS (
    SELECT *, list_filter([
        if(raw_data.duns IS NULL, 'duns', NULL),
        if(raw_data.primaryName IS NULL, 'primaryName', NULL),
        if(raw_data.primaryAddress.addressCountry.name IS NULL, 'primaryAddress.addressCountry.name', NULL),
        if(raw_data.primaryAddress.addressRegion.name IS NULL, 'primaryAddress.addressRegion.name', NULL),
        if(raw_data.primaryAddress.streetAddress.line1 IS NULL, 'primaryAddress.streetAddress.line1', NULL),
        if(raw_data.registeredName IS NULL, 'registeredName', NULL)
    ], lambda path: path IS NOT NULL) AS missing_paths
    FROM ods_datablocks_raw
),
tree_documents AS (
    SELECT *, list_filter([
        if(raw_data.transactionDetail.transactionID IS NULL, 'transactionDetail.transactionID', NULL),
        if(raw_data.globalUltimateDuns IS NULL, 'globalUltimateDuns', NULL)
    ], lambda path: path IS NOT NULL) AS missing_paths
    FROM ods_familytree_raw
),
staged_documents AS (
    SELECT 'data_blocks' AS feed, * EXCLUDE (raw_data), len(missing_paths) = 0 AS is_valid,
        coalesce(len(raw_data.industryCodes), 0) AS industry_count,
        coalesce(len(raw_data.stockExchanges), 0) AS stock_count, 0 AS member_count
    FROM company_documents
    UNION ALL
    SELECT 'family_tree', * EXCLUDE (raw_data), len(missing_paths) = 0,
        0, 0, coalesce(len(raw_data.familyTreeMembers), 0)
    FROM tree_documents
),
feed_labels(feed, label) AS (VALUES ('data_blocks', 'DataBlocks'), ('family_tree', 'FamilyTree')),
valid_companies AS (
    SELECT staged_id, ref_date, raw_data.industryCodes AS codes, raw_data.stockExchanges AS stocks,
        load_timestamp,
        raw_data.duns AS duns,
        raw_data.primaryName AS primary_name,
        raw_data.registeredName AS registered_name,
        raw_data.primaryIndustryCode.usSicV4 AS sic_id,
        raw_data.primaryIndustryCode.usSicV4Description AS sic_description,
        raw_data.defaultCurrency AS default_currency,
        raw_data.primaryAddress.addressCountry.name AS primary_address_country,
        raw_data.primaryAddress.continentalRegion.name AS primary_address_region,
        raw_data.primaryAddress.streetAddress.line1 AS primary_address_street,
        raw_data.primaryAddress.postalCode AS postal_code,
        raw_data.businessEntityType.description AS business_entity_type,
        raw_data.businessEntityType.dnbCode AS business_dnb_code,
        raw_data.incorporatedDate AS incorporated_date,
        raw_data.fiscalYearEnd AS fiscal_year_end,
        raw_data.legalEntityIdentifier AS legal_entity_identifier
    FROM company_documents
    WHERE len(missing_paths) = 0
),
daily_companies AS (
    SELECT *, lag(ref_date) OVER (PARTITION BY duns ORDER BY ref_date) AS previous_ref_date
    FROM (
        FROM valid_companies
        QUALIFY row_number() OVER (PARTITION BY duns, ref_date ORDER BY load_timestamp DESC, staged_id DESC) = 1
    )
),
current_companies AS (
    FROM valid_companies
    QUALIFY row_number() OVER (PARTITION BY duns ORDER BY ref_date DESC, load_timestamp DESC, staged_id DESC) = 1
),
company_listings AS (
    SELECT * EXCLUDE (listing), listing IS NULL AS is_null_element, listing.tickerName AS stock_name,
        listing.exchangeCountry.isoAlpha2Code AS country, listing.exchangeName.description AS exchange_name
    FROM (
        SELECT *, unnest(stocks) AS listing, generate_subscripts(stocks, 1)::INT AS listing_no
        FROM valid_companies
    )
),
current_listings AS (FROM company_listings SEMI JOIN current_companies USING (staged_id)),
valid_trees AS (
    SELECT *, raw_data.globalUltimateDuns AS global_duns,
        ref_date = max(ref_date) OVER (PARTITION BY raw_data.globalUltimateDuns) AS is_current
    FROM tree_documents
    WHERE len(missing_paths) = 0
),
families AS (SELECT global_duns, max(ref_date) AS ref_date FROM valid_trees GROUP BY global_duns),
member_entries AS (
    SELECT *, entry.duns AS duns, entry.corporateLinkage.hierarchyLevel AS hierarchy_level,
        entry.corporateLinkage.parent.duns AS parent_duns
    FROM (
        SELECT staged_id, ref_date, load_timestamp, global_duns, is_current,
            unnest(raw_data.familyTreeMembers) AS entry,
            generate_subscripts(raw_data.familyTreeMembers, 1)::INT AS member_no
        FROM valid_trees
    )
),
snapshot_members AS (
    FROM member_entries
    WHERE duns IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY global_duns, ref_date, duns ORDER BY staged_id DESC, member_no DESC) = 1
),
current_members AS (FROM snapshot_members WHERE is_current),
done_units AS (SELECT DISTINCT activity, ref_date FROM control_log WHERE status = 'SUCCESS'),
loaded_dates AS (
    SELECT feed, ref_date, max(load_timestamp) AS loaded_at
    FROM control_log JOIN feed_labels ON activity = 'DWIngest_' || label || '_' || ref_date
    WHERE status = 'SUCCESS'
    GROUP BY ALL
),
uploads AS (
    SELECT *, string_split(file_name, '_') AS pieces,
        if(len(pieces) >= 4, pieces[1], NULL) AS company_name,
        if(len(pieces) >= 4, pieces[2] || '_' || pieces[3], NULL) AS file_type,
        replace(pieces[4], '.json', '') AS ref_date,
        CASE contains(file_type, 'data_blocks') WHEN true THEN 'data_blocks' WHEN false THEN 'family_tree' END AS feed,
        'ODSIngest_' || company_name || '_' || file_type AS activity,
        folder = '' AND ends_with(file_name, '.json') AS is_listed,
        CASE
            WHEN regexp_full_match(content, '[ \t\r\n]*') THEN []
            WHEN NOT json_valid(content) THEN ['null'::JSON]
            -- json_valid lets trailing commas and NaN pass, which JSON does not allow.
            WHEN regexp_matches(regexp_replace(content, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}]|NaN') THEN ['null'::JSON]
            WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]')
            ELSE [content::JSON]
        END AS docs
    FROM (SELECT DISTINCT * FROM upload_files)
),
upload_documents AS (
    SELECT * EXCLUDE (content, docs), unnest(docs) AS doc, generate_subscripts(docs, 1)::INT AS doc_no
    FROM uploads
),
upload_objects AS (FROM upload_documents WHERE json_type(doc) = 'OBJECT'),
upload_values AS (
    WITH RECURSIVE walk(upload_id, doc_no, steps, value) AS (
        SELECT upload_id, doc_no, []::VARCHAR[], doc FROM upload_objects
        UNION ALL
        SELECT upload_id, doc_no, list_append(steps, coalesce('.' || unnest(json_keys(value)), '[]')),
            unnest(json_extract(value, '$.*') || json_extract(value, '$[*]'))
        FROM walk
    )
    SELECT upload_id, doc_no, steps, array_to_string(steps, '')[2:] AS field_path,
        CASE
            WHEN json_type(value) = 'NULL' THEN NULL
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(value, '-?[0-9]+') THEN 'long'
            ELSE lower(json_type(value))
        END AS kind
    FROM walk
    WHERE len(steps) > 0
),
files_to_stage AS (
    FROM uploads ANTI JOIN done_units USING (activity, ref_date)
    WHERE is_listed AND activity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY activity, ref_date ORDER BY modified_at, upload_id) = 1
),
new_documents AS (FROM upload_documents SEMI JOIN files_to_stage USING (upload_id))
