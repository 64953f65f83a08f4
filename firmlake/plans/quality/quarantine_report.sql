SELECT feed, company_name, field_path, count(*) AS missing,
    count(*) FILTER (len(missing_paths) = 1) AS only_missing, documents, count(*) / documents AS missing_share
FROM (SELECT *, unnest(missing_paths) AS field_path FROM staged_documents)
JOIN (SELECT feed, company_name, count(*) AS documents FROM staged_documents GROUP BY ALL) USING (feed, company_name)
GROUP BY feed, company_name, field_path, documents
