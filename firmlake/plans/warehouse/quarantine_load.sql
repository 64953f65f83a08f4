SELECT feed, staged_id, company_name, file_name, ref_date,
    'Missing fields in ' || label || ' for date ' || ref_date AS quarantine_reason,
    array_to_string(missing_paths, ',') AS missing_fields
FROM staged_documents JOIN feed_labels USING (feed)
WHERE NOT is_valid
