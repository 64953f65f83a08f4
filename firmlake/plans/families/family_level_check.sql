WITH RECURSIVE levels(global_duns, duns, computed_level) AS (
    SELECT global_duns, duns, 1 FROM current_members WHERE duns = global_duns
    UNION ALL
    SELECT m.global_duns, m.duns, computed_level + 1
    FROM levels JOIN current_members m ON m.global_duns = levels.global_duns AND m.parent_duns = levels.duns
    WHERE m.duns <> m.global_duns
)
SELECT global_duns, duns, hierarchy_level AS stated_level, computed_level,
    CASE
        WHEN computed_level IS NULL THEN 'detached'
        WHEN hierarchy_level IS NULL THEN 'unstated'
        WHEN hierarchy_level <> computed_level THEN 'wrong_level'
        ELSE 'ok'
    END AS status
FROM current_members LEFT JOIN levels USING (global_duns, duns)
