WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (staged_id, load_timestamp, codes, stocks))::VARCHAR FROM daily_companies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (duns, ref_date, previous_ref_date))))
)
SELECT later.duns, later.ref_date, later.column_name, later.previous_ref_date,
    earlier.value AS old_value, later.value AS new_value
FROM cells later
JOIN cells earlier
    ON earlier.duns = later.duns AND earlier.column_name = later.column_name
    AND earlier.ref_date = later.previous_ref_date
WHERE earlier.value IS DISTINCT FROM later.value
