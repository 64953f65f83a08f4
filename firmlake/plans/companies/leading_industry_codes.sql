SELECT duns, held.typeDnBCode AS type_dnb_code, held.code AS code, held.description AS description,
    held.priority AS priority, count(DISTINCT held.code) OVER (PARTITION BY duns, held.typeDnBCode) AS scheme_codes
FROM (SELECT duns, unnest(codes) AS held, generate_subscripts(codes, 1) AS place FROM current_companies)
WHERE held.typeDnBCode IS NOT NULL AND held.code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY duns, held.typeDnBCode ORDER BY held.priority NULLS LAST, place) = 1
