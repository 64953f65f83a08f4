WITH checked AS (
    SELECT feed, ref_date,
        CASE feed
            WHEN 'data_blocks' THEN list_count(json_extract_string(doc, [
                '$.duns', '$.primaryName', '$.registeredName', '$.primaryAddress.addressCountry.name',
                '$.primaryAddress.addressRegion.name', '$.primaryAddress.streetAddress.line1'
            ])) = 6
            ELSE list_count(json_extract_string(doc, ['$.globalUltimateDuns', '$.transactionDetail.transactionID'])) = 2
        END AS is_valid,
        if(feed = 'data_blocks', json_array_length(doc, '$.industryCodes'), 0) AS industry_count,
        if(feed = 'data_blocks', json_array_length(doc, '$.stockExchanges'), 0) AS stock_count,
        if(feed = 'family_tree', json_array_length(doc, '$.familyTreeMembers'), 0) AS member_count
    FROM new_documents
    UNION ALL
    SELECT feed, ref_date, is_valid, industry_count, stock_count, member_count FROM staged_documents
),
per_date AS (
    SELECT ref_date,
        count(*) FILTER (is_valid AND feed = 'data_blocks') AS dw_company_data,
        count(*) FILTER (is_valid AND feed = 'family_tree') AS dw_family_tree,
        sum(if(is_valid, industry_count, 0))::BIGINT AS dw_industry_code,
        sum(if(is_valid, stock_count, 0))::BIGINT AS dw_stock_exchanges,
        sum(if(is_valid, member_count, 0))::BIGINT AS dw_family_tree_members,
        count(*) FILTER (NOT is_valid) AS quarantine,
        count(DISTINCT feed) AS control_log
    FROM checked ANTI JOIN loaded_dates USING (feed, ref_date)
    GROUP BY ref_date
),
gains AS (
    SELECT target, ref_date, gained
    FROM (UNPIVOT per_date ON COLUMNS(* EXCLUDE (ref_date)) INTO NAME target VALUE gained)
    UNION ALL
    SELECT if(feed = 'data_blocks', 'ods_datablocks_raw', 'ods_familytree_raw'), ref_date, 1 FROM new_documents
    UNION ALL
    SELECT 'control_log', ref_date, 1 FROM files_to_stage
)
SELECT target, ref_date, sum(gained)::BIGINT AS rows_added FROM gains WHERE gained > 0 GROUP BY ALL
