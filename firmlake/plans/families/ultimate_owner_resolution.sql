WITH RECURSIVE owners AS (
    SELECT f.global_duns, first(m.global_duns ORDER BY m.ref_date DESC, m.global_duns) AS owner_duns
    FROM families f LEFT JOIN current_members m ON m.duns = f.global_duns AND m.global_duns <> f.global_duns
    GROUP BY f.global_duns
),
tops(global_duns, top_duns, hops) AS (
    SELECT global_duns, global_duns, 0 FROM owners WHERE owner_duns IS NULL
    UNION ALL
    SELECT owners.global_duns, top_duns, hops + 1 FROM tops JOIN owners ON owner_duns = tops.global_duns
)
SELECT global_duns, owner_duns, top_duns, hops FROM owners LEFT JOIN tops USING (global_duns)
