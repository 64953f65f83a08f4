SELECT feed, ref_date, file_name, count(*) FILTER (NOT is_valid) AS quarantined,
    count(*) FILTER (is_valid) AS parent_rows,
    sum(if(is_valid, industry_count + stock_count + member_count, 0))::BIGINT AS child_rows
FROM staged_documents JOIN loaded_dates USING (feed, ref_date)
WHERE load_timestamp > loaded_at
GROUP BY ALL
