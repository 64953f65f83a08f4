SELECT load_timestamp, held.code AS code, duns, held.description AS description,
    held.typeDescription AS type_description, held.typeDnBCode AS type_dnb_code, held.priority AS priority
FROM (SELECT load_timestamp, duns, unnest(codes) AS held FROM valid_companies)
