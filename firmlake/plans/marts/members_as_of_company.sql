SELECT m.staged_id AS tree_staged_id, member_no, global_duns, m.ref_date, m.duns,
    c.staged_id AS company_staged_id, c.ref_date AS company_ref_date, registered_name
FROM member_entries m LEFT JOIN daily_companies c ON c.duns = m.duns AND c.ref_date <= m.ref_date
WHERE m.duns IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.staged_id, member_no ORDER BY c.ref_date DESC) = 1
