WITH sightings AS (
    SELECT file_name, load_timestamp AS staged_at, NULL AS logged_at FROM staged_documents
    UNION ALL
    SELECT file_name, NULL, load_timestamp FROM control_log
    WHERE status = 'SUCCESS' AND starts_with(activity, 'ODSIngest_')
)
SELECT file_name, count(staged_at) AS documents, count(DISTINCT staged_at) AS loads,
    count(DISTINCT logged_at) AS log_entries,
    CASE
        WHEN log_entries = 0 THEN 'unlogged'
        WHEN documents = 0 THEN 'no_documents'
        WHEN loads > 1 OR log_entries > 1 THEN 'repeated'
        ELSE 'ok'
    END AS finding
FROM sightings
GROUP BY file_name
