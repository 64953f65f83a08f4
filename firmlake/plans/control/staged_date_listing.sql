SELECT feed, ref_date, row_number() OVER (PARTITION BY feed ORDER BY ref_date)::INT AS date_rank,
    count(DISTINCT file_name) AS files, count(*) AS documents, loaded_at, loaded_at IS NULL AS pending
FROM staged_documents LEFT JOIN loaded_dates USING (feed, ref_date)
GROUP BY feed, ref_date, loaded_at
