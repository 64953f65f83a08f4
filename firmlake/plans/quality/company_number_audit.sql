WITH uses AS (
    SELECT raw_data.duns AS duns, true AS is_company FROM ods_datablocks_raw
    UNION ALL SELECT raw_data.globalUltimateDuns, false FROM ods_familytree_raw
    UNION ALL SELECT unnest(raw_data.familyTreeMembers).duns, false FROM ods_familytree_raw
),
numbers AS (
    SELECT duns, count(*) FILTER (is_company) AS company_documents,
        count(*) FILTER (NOT is_company) AS tree_entries,
        CASE
            WHEN regexp_full_match(duns, '[0 -]*') THEN 'placeholder'
            WHEN regexp_full_match(duns, '[0-9]{9}') THEN NULL
            WHEN regexp_full_match(duns, '[ -]*([0-9][ -]*){9}') THEN 'separators'
            WHEN regexp_full_match(duns, '[ -]*([0-9][ -]*){1,8}') THEN 'lost_zeros'
            ELSE 'unreadable'
        END AS problem
    FROM uses
    WHERE duns IS NOT NULL
    GROUP BY duns
),
repairs AS (
    SELECT *, CASE WHEN problem IN ('separators', 'lost_zeros')
        THEN lpad(regexp_replace(duns, '[ -]', '', 'g'), 9, '0') END AS repaired_duns
    FROM numbers
    WHERE problem IS NOT NULL
)
SELECT repairs.*, coalesce(numbers.company_documents, 0) AS repaired_documents
FROM repairs LEFT JOIN numbers ON numbers.duns = repaired_duns
