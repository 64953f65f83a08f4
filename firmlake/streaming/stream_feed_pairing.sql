SELECT company_name, ref_date,
    min(load_timestamp) FILTER (feed = 'data_blocks') AS blocks_loaded_at,
    min(load_timestamp) FILTER (feed = 'family_tree') AS tree_loaded_at,
    CASE WHEN tree_loaded_at IS NULL THEN 'blocks_only' WHEN blocks_loaded_at IS NULL THEN 'tree_only' ELSE 'complete' END AS status,
    if(status = 'complete', greatest(blocks_loaded_at, tree_loaded_at), NULL) AS completed_at
FROM staged_documents
GROUP BY company_name, ref_date
