WITH fates AS (
    SELECT feed, ref_date, if(file_name IN (SELECT file_name FROM files_to_stage), 'replaced', 'kept') AS fate
    FROM staged_documents
    UNION ALL
    SELECT feed, ref_date, 'added' FROM new_documents
)
SELECT feed, ref_date, count(*) FILTER (fate = 'kept') AS kept, count(*) FILTER (fate = 'replaced') AS replaced,
    count(*) FILTER (fate = 'added') AS added, kept + added AS final_rows
FROM fates
GROUP BY feed, ref_date
