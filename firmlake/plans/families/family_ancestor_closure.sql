WITH RECURSIVE links AS (
    SELECT child.global_duns, child.duns, child.parent_duns
    FROM current_members child
    JOIN current_members parent ON parent.global_duns = child.global_duns AND parent.duns = child.parent_duns
    WHERE child.duns <> child.global_duns
),
walks(global_duns, path) AS (
    SELECT global_duns, [duns] FROM links
    UNION ALL
    SELECT walks.global_duns, list_append(path, parent_duns)
    FROM walks JOIN links ON links.global_duns = walks.global_duns AND links.duns = path[-1]
    WHERE NOT list_contains(path, parent_duns)
)
SELECT global_duns, path[1] AS duns, path[-1] AS ancestor_duns, (len(path) - 1)::INT AS distance
FROM walks
WHERE len(path) > 1
