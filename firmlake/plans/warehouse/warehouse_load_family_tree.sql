SELECT ref_date, count(*) AS documents, count(*) FILTER (NOT is_valid) AS quarantined,
    count(*) FILTER (is_valid) AS tree_rows, sum(if(is_valid, member_count, 0))::BIGINT AS member_rows
FROM staged_documents ANTI JOIN loaded_dates USING (feed, ref_date)
WHERE feed = 'family_tree'
GROUP BY ref_date
