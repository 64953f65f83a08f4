WITH fates AS (
    SELECT feed, ref_date, CASE
        WHEN ref_date >= '20260125' OR NOT regexp_full_match(ref_date, '[0-9]{8}')
            OR starts_with(ref_date, '0000') OR try_strptime(ref_date, '%Y%m%d') IS NULL THEN 'recent'
        WHEN loaded_at IS NULL OR load_timestamp > loaded_at THEN 'unloaded'
        WHEN feed = 'data_blocks' AND staged_id IN (SELECT staged_id FROM current_companies) THEN 'current'
        WHEN feed = 'family_tree' AND staged_id IN (SELECT staged_id FROM valid_trees WHERE is_current) THEN 'current'
        ELSE 'archived'
    END AS fate
    FROM staged_documents LEFT JOIN loaded_dates USING (feed, ref_date)
)
SELECT feed, ref_date, count(*) FILTER (fate = 'recent') AS kept_recent,
    count(*) FILTER (fate = 'unloaded') AS kept_unloaded, count(*) FILTER (fate = 'current') AS kept_current,
    count(*) FILTER (fate = 'archived') AS archived
FROM fates
GROUP BY ALL
