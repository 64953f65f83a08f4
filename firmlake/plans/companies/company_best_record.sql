SELECT duns, count(*) AS documents,
    arg_max(
        COLUMNS(* EXCLUDE (duns, recency)),
        if(trim(COLUMNS(* EXCLUDE (duns, recency))::VARCHAR, ' ') <> '', recency, NULL)
    ) AS "\0"
FROM (
    SELECT * EXCLUDE (codes, stocks, ref_date, load_timestamp, staged_id),
        row_number() OVER (ORDER BY ref_date, load_timestamp, staged_id) AS recency
    FROM valid_companies
)
GROUP BY duns
