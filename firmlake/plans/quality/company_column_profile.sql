WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY ref_date, column_name, value) AS frequency
    FROM (SELECT COLUMNS(* EXCLUDE (staged_id, load_timestamp, codes, stocks))::VARCHAR FROM valid_companies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ref_date))))
)
SELECT ref_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (replace(value, ' ', '') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
    first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM cells
GROUP BY ALL
