SELECT ref_date, count(*) AS documents, count(*) FILTER (NOT is_valid) AS quarantined,
    count(*) FILTER (is_valid) AS company_rows,
    sum(if(is_valid, industry_count, 0))::BIGINT AS industry_rows,
    sum(if(is_valid, stock_count, 0))::BIGINT AS stock_rows
FROM staged_documents ANTI JOIN loaded_dates USING (feed, ref_date)
WHERE feed = 'data_blocks'
GROUP BY ref_date
