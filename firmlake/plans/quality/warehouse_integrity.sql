SELECT 'member_without_company' AS check_name, duns, count(*) AS offending_rows
FROM member_entries ANTI JOIN valid_companies USING (duns) WHERE duns IS NOT NULL GROUP BY duns
UNION ALL
SELECT 'company_without_family', duns, count(*)
FROM valid_companies ANTI JOIN member_entries USING (duns) GROUP BY duns
UNION ALL
SELECT 'root_without_company', global_duns, count(*)
FROM valid_trees ANTI JOIN valid_companies ON duns = global_duns GROUP BY global_duns
UNION ALL
SELECT 'root_not_member', global_duns, count(*)
FROM valid_trees ANTI JOIN (FROM member_entries WHERE duns = global_duns) USING (global_duns) GROUP BY global_duns
