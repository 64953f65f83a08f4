WITH steps AS (
    SELECT *, lag(ref_date) OVER (PARTITION BY global_duns ORDER BY ref_date) AS previous_ref_date
    FROM (SELECT DISTINCT global_duns, ref_date FROM valid_trees)
    QUALIFY previous_ref_date IS NOT NULL
),
earlier AS (
    SELECT steps.*, duns, hierarchy_level AS old_level, true AS was_member
    FROM steps JOIN snapshot_members m ON m.global_duns = steps.global_duns AND m.ref_date = previous_ref_date
),
later AS (
    SELECT steps.*, duns, hierarchy_level AS new_level, true AS is_member
    FROM steps JOIN snapshot_members USING (global_duns, ref_date)
)
SELECT global_duns, ref_date, duns, previous_ref_date,
    CASE WHEN was_member IS NULL THEN 'joined' WHEN is_member IS NULL THEN 'left' ELSE 'moved' END AS change,
    old_level, new_level
FROM earlier FULL JOIN later USING (global_duns, ref_date, previous_ref_date, duns)
WHERE was_member IS NULL OR is_member IS NULL OR old_level <> new_level
