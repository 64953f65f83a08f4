WITH per_date AS (
    SELECT ref_date,
        count(*) FILTER (is_valid AND feed = 'data_blocks') AS dw_company_data,
        count(*) FILTER (is_valid AND feed = 'family_tree') AS dw_family_tree,
        sum(if(is_valid, industry_count, 0))::BIGINT AS dw_industry_code,
        sum(if(is_valid, stock_count, 0))::BIGINT AS dw_stock_exchanges,
        sum(if(is_valid, member_count, 0))::BIGINT AS dw_family_tree_members,
        count(*) FILTER (NOT is_valid) AS quarantine,
        count(DISTINCT feed) AS control_log
    FROM staged_documents ANTI JOIN loaded_dates USING (feed, ref_date)
    GROUP BY ref_date
)
SELECT target, ref_date, row_count
FROM (UNPIVOT per_date ON COLUMNS(* EXCLUDE (ref_date)) INTO NAME target VALUE row_count)
WHERE row_count > 0
