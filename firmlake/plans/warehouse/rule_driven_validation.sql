WITH documents AS (
    SELECT 'data_blocks' AS feed, staged_id, ref_date, to_json(raw_data) AS doc FROM ods_datablocks_raw
    UNION ALL
    SELECT 'family_tree', staged_id, ref_date, to_json(raw_data) FROM ods_familytree_raw
),
verdicts AS (
    SELECT s.rule_set, d.feed, ref_date, staged_id,
        bool_and(field_path IS NULL OR (doc ->> ('$."' || replace(field_path, '.', '"."') || '"')) IS NOT NULL) AS passes
    FROM documents d
    JOIN (SELECT DISTINCT rule_set, unnest(['data_blocks', 'family_tree']) AS feed FROM mandatory_rules) s USING (feed)
    LEFT JOIN mandatory_rules r ON r.rule_set = s.rule_set AND r.feed = d.feed
    GROUP BY ALL
)
SELECT rule_set, feed, ref_date, count(*) FILTER (passes) AS valid, count(*) FILTER (NOT passes) AS quarantined
FROM verdicts
GROUP BY ALL
