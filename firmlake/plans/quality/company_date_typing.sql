SELECT staged_id, duns,
    if(regexp_full_match(ref_date, '[0-9]{8}') AND ref_date >= '0001', try_strptime(ref_date, '%Y%m%d')::DATE, NULL) AS ref_day,
    if(
        regexp_full_match(incorporated_date, '[0-9]{4}(-[0-9]{2}){0,2}') AND incorporated_date >= '0001',
        try_cast(left(incorporated_date || '-01-01', 10) AS DATE),
        NULL
    ) AS incorporated_on,
    CASE
        WHEN incorporated_date IS NULL THEN 'missing'
        WHEN incorporated_on IS NULL THEN 'invalid'
        ELSE ['year', 'month', 'day'][len(string_split(incorporated_date, '-'))]
    END AS date_precision
FROM valid_companies
