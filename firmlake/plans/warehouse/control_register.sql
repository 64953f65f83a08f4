SELECT activity, ref_date, file_name, 'SUCCESS' AS status FROM files_to_stage
UNION ALL
SELECT 'DWIngest_' || label || '_' || ref_date, ref_date, label, 'SUCCESS'
FROM (SELECT feed, ref_date FROM staged_documents UNION SELECT feed, ref_date FROM new_documents)
JOIN feed_labels USING (feed)
ANTI JOIN loaded_dates USING (feed, ref_date)
