SELECT feed, file_name, count(DISTINCT load_timestamp) AS loads, kept_load,
    count(*) FILTER (load_timestamp = kept_load) AS kept_rows,
    count(*) FILTER (load_timestamp > kept_load) AS removed_rows
FROM (SELECT *, min(load_timestamp) OVER (PARTITION BY feed, file_name) AS kept_load FROM staged_documents)
GROUP BY feed, file_name, kept_load
HAVING loads > 1
