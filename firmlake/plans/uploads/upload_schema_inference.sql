SELECT field_path, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
    CASE WHEN count(DISTINCT kind) = 1 THEN kinds WHEN kinds = 'double,long' THEN 'double' ELSE 'string' END AS data_type,
    count(kind) AS occurrences, min(modified_at) AS first_seen
FROM upload_values JOIN uploads USING (upload_id)
GROUP BY field_path
