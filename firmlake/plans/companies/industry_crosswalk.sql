WITH holdings AS (
    SELECT DISTINCT duns, held.typeDnBCode AS scheme, held.code AS code
    FROM (SELECT duns, unnest(codes) AS held FROM current_companies)
    WHERE held.typeDnBCode IS NOT NULL AND held.code IS NOT NULL
),
together AS (
    SELECT a.duns, a.scheme AS from_scheme, a.code AS from_code, b.scheme AS to_scheme, b.code AS to_code,
        count(DISTINCT a.duns) OVER (PARTITION BY a.scheme, a.code, b.scheme) AS candidates
    FROM holdings a JOIN holdings b ON a.duns = b.duns AND a.scheme <> b.scheme
)
SELECT from_scheme, from_code, to_scheme, to_code, count(*) AS companies, candidates, count(*) / candidates AS share
FROM together
GROUP BY from_scheme, from_code, to_scheme, to_code, candidates
QUALIFY row_number() OVER (PARTITION BY from_scheme, from_code, to_scheme ORDER BY count(*) DESC, to_code) = 1
