SELECT staged_id, duns,
    array_to_string(list_transform(v.codes, lambda c: coalesce(c.code, '')), '|') AS codes,
    array_to_string(list_transform(v.codes, lambda c: coalesce(c.priority::VARCHAR, '')), '|') AS priorities,
    len(v.codes)::INT AS code_count
FROM valid_companies v
