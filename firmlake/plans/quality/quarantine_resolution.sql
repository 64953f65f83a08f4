WITH first_of_load AS (SELECT duns, load_timestamp, min(staged_id) AS staged_id FROM valid_companies GROUP BY ALL)
SELECT bad.staged_id, raw_data.duns AS duns,
    CASE WHEN raw_data.duns IS NULL THEN 'unidentified' WHEN good.duns IS NULL THEN 'open' ELSE 'resolved' END AS status,
    good.staged_id AS resolved_by, good.load_timestamp AS resolved_at,
    (epoch_us(good.load_timestamp) - epoch_us(bad.load_timestamp)) // 1000000 AS wait_seconds
FROM company_documents bad
LEFT JOIN first_of_load good ON good.duns = raw_data.duns AND good.load_timestamp > bad.load_timestamp
WHERE len(missing_paths) > 0
QUALIFY row_number() OVER (PARTITION BY bad.staged_id ORDER BY good.load_timestamp) = 1
