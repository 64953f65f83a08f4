WITH delivered AS (
    SELECT if(contains(file_name, 'data_blocks'), 'data_blocks', 'family_tree') AS feed,
        array_to_string(list_filter(steps, lambda step: step <> '[]'), '')[2:] AS field_path,
        count(DISTINCT (upload_id, doc_no)) AS delivering
    FROM upload_values JOIN uploads USING (upload_id)
    WHERE kind NOT IN ('object', 'array')
    GROUP BY 1, 2
),
whitelisted AS (SELECT DISTINCT feed, field_path, true AS is_whitelisted FROM whitelist_rules)
SELECT feed, field_path, coalesce(delivering, 0) AS documents,
    CASE WHEN delivering IS NULL THEN 'never_delivered' WHEN is_whitelisted THEN 'kept' ELSE 'dropped' END AS status
FROM delivered FULL JOIN whitelisted USING (feed, field_path)
