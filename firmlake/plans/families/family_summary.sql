WITH members AS (
    SELECT global_duns, duns, hierarchy_level, entry.primaryIndustryCode.usSicV4 AS industry,
        entry.primaryAddress.addressCountry.name AS country,
        count(country) OVER (PARTITION BY global_duns, country) AS in_country
    FROM current_members
)
SELECT global_duns, ref_date, count(duns) AS members, max(hierarchy_level) AS max_level,
    count(DISTINCT country) AS countries, count(DISTINCT industry) AS industries,
    first(country ORDER BY in_country DESC, country) AS main_country
FROM families LEFT JOIN members USING (global_duns)
GROUP BY ALL
