WITH RECURSIVE holdings AS (
    SELECT global_duns, duns FROM current_members UNION SELECT global_duns, global_duns FROM families
),
links AS (SELECT DISTINCT a.global_duns AS one, b.global_duns AS other FROM holdings a JOIN holdings b USING (duns)),
reached(global_duns, origin) AS (
    SELECT global_duns, global_duns FROM families
    UNION
    SELECT other, origin FROM reached JOIN links ON one = global_duns WHERE origin < other
)
SELECT global_duns, min(origin) AS group_duns, count(*) OVER (PARTITION BY min(origin)) AS group_families
FROM reached
GROUP BY global_duns
