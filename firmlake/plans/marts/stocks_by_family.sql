SELECT global_duns, count(DISTINCT m.duns) AS members, count(DISTINCT l.duns) AS listed_members,
    count(l.duns) AS listings, count(DISTINCT exchange_name) AS exchanges
FROM current_members m LEFT JOIN current_listings l ON l.duns = m.duns
GROUP BY global_duns
HAVING listings > 0
