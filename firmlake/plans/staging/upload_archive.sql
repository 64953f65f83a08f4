SELECT upload_id, file_name,
    CASE
        WHEN NOT is_listed THEN 'not_listed'
        WHEN len(pieces) < 4 THEN 'bad_name'
        WHEN EXISTS (FROM done_units d WHERE d.activity = u.activity AND d.ref_date = u.ref_date) THEN 'already_loaded'
        WHEN upload_id NOT IN (SELECT upload_id FROM files_to_stage) THEN 'duplicate_unit'
        ELSE 'staged'
    END AS outcome,
    if(upload_id IN (SELECT upload_id FROM files_to_stage), 'processed', 'uploads') AS location
FROM uploads u
